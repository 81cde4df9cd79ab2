SELECT sub_claim_type, count(*) AS num_rows, count(DISTINCT order_id) AS num_orders
FROM claim_sheet
WHERE sub_claim_type IS NULL OR sub_claim_type NOT IN ('Damaged Item', 'Missing Item')
GROUP BY sub_claim_type
