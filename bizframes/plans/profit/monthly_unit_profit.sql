WITH counts AS (
  SELECT sku, month, year, country_id, count(*) AS n FROM profit_plan GROUP BY ALL
), flagged AS (
  SELECT p.*, c.n AS occurrences,
         EXISTS (SELECT 1 FROM products pr WHERE pr.product_sku = p.sku) AS known_sku
  FROM profit_plan p JOIN counts c ON p.sku IS NOT DISTINCT FROM c.sku AND p.month = c.month
       AND p.year = c.year AND p.country_id = c.country_id
), report AS (
  SELECT workbook, count(*) AS num_rows, count(*) FILTER (WHERE occurrences > 1) AS duplicate_rows,
         count(*) FILTER (WHERE NOT known_sku) AS unknown_sku_rows,
         (count(*) FILTER (WHERE occurrences > 1) = 0 AND count(*) FILTER (WHERE NOT known_sku) = 0) AS accepted
  FROM flagged GROUP BY workbook
), accepted AS (
  SELECT p.* FROM profit_plan p WHERE p.workbook IN (SELECT workbook FROM report WHERE accepted)
), monthly AS (
  SELECT pr.id AS product_id, a.sku, a.country_id, pr.group_id, pr.brand_id,
         make_date(a.year, a.month, 1) AS date, a.month, a.year, a.quantity, a.revenue, a.profit,
         CASE WHEN a.quantity > 0 AND a.profit IS NOT NULL THEN a.profit / a.quantity END AS unit_profit
  FROM accepted a JOIN products pr ON pr.product_sku = a.sku
)
SELECT * FROM monthly
