WITH RECURSIVE counts AS (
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
), bounds AS (
  SELECT min(date) AS s FROM monthly
), cal AS (
  SELECT CAST(unnest(generate_series(CAST(s AS TIMESTAMP), TIMESTAMP '2025-06-01', INTERVAL 1 MONTH)) AS DATE) AS d
  FROM bounds WHERE s <= DATE '2025-06-01'
), series AS (
  SELECT DISTINCT product_id, country_id, group_id, brand_id FROM monthly
), dense AS (
  SELECT product_id, country_id, group_id, brand_id, date, month, year, sku, quantity, revenue, profit, unit_profit
  FROM monthly
  UNION ALL
  SELECT s.product_id, s.country_id, s.group_id, s.brand_id, c.d, CAST(month(c.d) AS INTEGER), CAST(year(c.d) AS INTEGER),
         CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM series s CROSS JOIN cal c
  WHERE NOT EXISTS (SELECT 1 FROM monthly m WHERE m.product_id = s.product_id AND m.country_id = s.country_id AND m.date = c.d)
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, country_id ORDER BY date) AS rn FROM dense
), walk AS (
  SELECT product_id, country_id, rn, unit_profit AS v,
         CAST(NULL AS DOUBLE) AS w1, CAST(NULL AS DOUBLE) AS w2, unit_profit AS w3
  FROM numbered WHERE rn = 1
  UNION ALL
  SELECT n.product_id, n.country_id, n.rn, f.v, w.w2, w.w3, f.v
  FROM walk w
  JOIN numbered n ON n.product_id = w.product_id AND n.country_id = w.country_id AND n.rn = w.rn + 1
  CROSS JOIN LATERAL (
    SELECT coalesce(n.unit_profit,
      CASE len(l) WHEN 0 THEN NULL WHEN 1 THEN l[1] WHEN 2 THEN (l[1] + l[2]) / 2 ELSE l[2] END) AS v
    FROM (SELECT list_sort(list_filter([w.w1, w.w2, w.w3], lambda x: x IS NOT NULL)) AS l)
  ) f
), median_filled AS (
  SELECT n.product_id, n.country_id, n.group_id, n.brand_id, n.date, n.month, n.year, n.sku, n.quantity,
         n.revenue, n.profit, w.v AS unit_profit
  FROM numbered n JOIN walk w ON n.product_id = w.product_id AND n.country_id = w.country_id AND n.rn = w.rn
), group_means AS (
  SELECT group_id, year, month, country_id, avg(unit_profit) AS mean_unit_profit, count(*) AS num_values
  FROM median_filled WHERE unit_profit IS NOT NULL AND group_id IS NOT NULL GROUP BY ALL
), group_filled AS (
  SELECT f.product_id, f.country_id, f.group_id, f.brand_id, f.date, f.month, f.year, f.sku, f.quantity,
         f.revenue, f.profit, coalesce(f.unit_profit, g.mean_unit_profit) AS unit_profit
  FROM median_filled f LEFT JOIN group_means g ON f.group_id = g.group_id AND f.year = g.year
       AND f.month = g.month AND f.country_id = g.country_id
), brand_means AS (
  SELECT brand_id, year, month, country_id, avg(unit_profit) AS mean_unit_profit, count(*) AS num_values
  FROM group_filled WHERE unit_profit IS NOT NULL AND brand_id IS NOT NULL GROUP BY ALL
), filled AS (
  SELECT f.product_id, f.country_id, f.group_id, f.brand_id, f.date, f.month, f.year, f.sku, f.quantity,
         f.revenue, f.profit, coalesce(f.unit_profit, b.mean_unit_profit) AS unit_profit
  FROM group_filled f LEFT JOIN brand_means b ON f.brand_id = b.brand_id AND f.year = b.year
       AND f.month = b.month AND f.country_id = b.country_id
), first AS (
  SELECT min(date) AS s FROM monthly
), actual AS (
  SELECT product_id, country_id, CAST(date_trunc('month', report_date) AS DATE) AS month,
         coalesce(sum(quantity), 0) AS actual_qty
  FROM daily_sales, first WHERE report_date >= first.s AND report_date <= DATE '2025-06-15'
  GROUP BY ALL
), pva AS (
  SELECT f.product_id, f.country_id, f.date, CAST(coalesce(f.quantity, 0) AS DOUBLE) AS plan_qty,
         CAST(a.actual_qty AS BIGINT) AS actual_qty, f.unit_profit
  FROM filled f LEFT JOIN actual a ON f.product_id = a.product_id AND f.country_id = a.country_id AND f.date = a.month
)
SELECT * FROM pva
