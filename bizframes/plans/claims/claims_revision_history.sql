WITH typed AS (
  SELECT export_file, export_row, order_id,
         coalesce(try_strptime(claim_date, '%Y-%m-%d'), try_strptime(claim_date, '%m/%d/%Y'),
                  try_strptime(claim_date, '%Y-%m-%d %H:%M:%S'))::DATE AS claim_date,
         CASE WHEN regexp_full_match(case_amount, '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(case_amount AS DOUBLE) ELSE 0.0 END AS case_amount,
         nullif(cashflow_type, '') AS cashflow_type,
         CASE WHEN regexp_full_match(claim_amount, '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(claim_amount AS DOUBLE) ELSE 0.0 END AS claim_amount,
         nullif(reason, '') AS reason,
         CAST(CASE WHEN sub_claim_type = 'Damaged Item' THEN 1 WHEN sub_claim_type = 'Missing Item' THEN 2 ELSE 0 END AS BIGINT) AS sub_claim_type_id
  FROM claim_sheet
), states AS (
  SELECT t.*, CAST(o.sales_channel_id AS BIGINT) AS sales_channel_id, o.purchased_date, t.order_id || '_' || t.sub_claim_type_id AS id
  FROM typed t JOIN shop_orders o ON t.order_id = o.order_id
  WHERE o.sales_channel_id <> 0
  QUALIFY row_number() OVER (PARTITION BY t.order_id, t.sub_claim_type_id, export_file ORDER BY export_row DESC) = 1
), compared AS (
  SELECT *, lag(export_file) OVER w IS NULL
            OR claim_date IS DISTINCT FROM lag(claim_date) OVER w OR case_amount IS DISTINCT FROM lag(case_amount) OVER w
            OR cashflow_type IS DISTINCT FROM lag(cashflow_type) OVER w OR claim_amount IS DISTINCT FROM lag(claim_amount) OVER w
            OR reason IS DISTINCT FROM lag(reason) OVER w AS begins
  FROM states WINDOW w AS (PARTITION BY id ORDER BY export_file)
)
SELECT order_id, claim_date, case_amount, cashflow_type, claim_amount, reason, sub_claim_type_id, sales_channel_id, purchased_date, id,
       CAST(row_number() OVER (PARTITION BY id ORDER BY export_file) AS INTEGER) AS version, export_file AS from_file,
       lead(export_file) OVER (PARTITION BY id ORDER BY export_file) AS to_file
FROM compared WHERE begins
