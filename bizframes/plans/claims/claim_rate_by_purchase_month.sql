WITH typed AS (
  SELECT *,
         order_id || '_' || CAST(sub_claim_type_id AS VARCHAR) AS id,
         row_number() OVER (PARTITION BY order_id || '_' || CAST(sub_claim_type_id AS VARCHAR)
                            ORDER BY export_file DESC, export_row DESC) AS rn
  FROM (
    SELECT export_file, export_row, order_id,
           coalesce(try_strptime(claim_date, '%Y-%m-%d'), try_strptime(claim_date, '%m/%d/%Y'),
                    try_strptime(claim_date, '%Y-%m-%d %H:%M:%S'))::DATE AS claim_date,
           CAST(CASE WHEN sub_claim_type = 'Damaged Item' THEN 1 WHEN sub_claim_type = 'Missing Item' THEN 2 ELSE 0 END AS BIGINT) AS sub_claim_type_id,
           CASE WHEN regexp_full_match(case_amount, '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(case_amount AS DOUBLE) ELSE 0.0 END AS case_amount,
           cashflow_type,
           CASE WHEN regexp_full_match(claim_amount, '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(claim_amount AS DOUBLE) ELSE 0.0 END AS claim_amount,
           reason
    FROM claim_sheet
  ) s
), enriched AS (
  SELECT t.*, coalesce(o.sales_channel_id, 0) AS sales_channel_id, o.purchased_date
  FROM typed t LEFT JOIN shop_orders o ON t.order_id = o.order_id
  WHERE t.rn = 1
), store AS (
  SELECT order_id, claim_date, case_amount, nullif(cashflow_type, '') AS cashflow_type, claim_amount,
         nullif(reason, '') AS reason, sub_claim_type_id, CAST(sales_channel_id AS BIGINT) AS sales_channel_id,
         purchased_date, id
  FROM enriched
  WHERE sales_channel_id <> 0
), per_order AS (
  SELECT order_id, count(*) AS claims, sum(case_amount) AS amount FROM store GROUP BY order_id
)
SELECT CAST(o.sales_channel_id AS BIGINT) AS sales_channel_id, CAST(date_trunc('month', o.purchased_date) AS DATE) AS purchase_month,
       count(*) AS num_orders, count(c.order_id) AS claimed_orders, count(c.order_id) / count(*) AS claim_rate,
       CAST(coalesce(sum(c.claims), 0) AS BIGINT) AS num_claims, sum(o.order_total) AS order_total, coalesce(sum(c.amount), 0.0) AS case_amount
FROM shop_orders o LEFT JOIN per_order c ON c.order_id = o.order_id
WHERE o.sales_channel_id <> 0
GROUP BY ALL
