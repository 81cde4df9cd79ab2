WITH m AS (
  SELECT DISTINCT CAST(date AS DATE) AS date, product_id, country_id, CAST(quantity AS DOUBLE) AS quantity,
         CASE WHEN isnan(unit_profit) THEN NULL ELSE unit_profit END AS unit_profit
  FROM unit_profit WHERE date BETWEEN DATE '2024-01-01' AND DATE '2025-06-15'
), d AS (
  SELECT product_id, country_id, report_date AS date, sum(quantity) AS quantity, sum(revenue) AS revenue,
         sum(quantity_fc) AS quantity_fc, sum(revenue_fc) AS revenue_fc, sum(profit_fc) AS profit_fc
  FROM daily_sales WHERE report_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-15'
  GROUP BY product_id, country_id, report_date
), a AS (
  SELECT product_id, country_id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(quantity) AS DOUBLE) AS actual
  FROM d GROUP BY ALL
), u AS (
  SELECT m.product_id, m.country_id, CAST(date_trunc('month', m.date) AS DATE) AS month,
         CASE WHEN m.unit_profit > 300 AND a.actual > m.quantity THEN
              CASE WHEN m.quantity <> 0 AND a.actual / m.quantity > 0
                   THEN m.unit_profit * (1 + ln(a.actual / m.quantity)) / (a.actual / m.quantity) END
              ELSE m.unit_profit END AS u
  FROM m m LEFT JOIN a a ON m.product_id = a.product_id AND m.country_id = a.country_id
       AND CAST(date_trunc('month', m.date) AS DATE) = a.month
), alloc AS (
  SELECT d.product_id, CAST(d.quantity AS BIGINT) AS quantity, CAST(d.revenue AS DECIMAL(28,2)) AS revenue,
         CAST(d.quantity_fc AS BIGINT) AS quantity_fc, CAST(d.revenue_fc AS DECIMAL(28,2)) AS revenue_fc,
         CAST(d.profit_fc AS DECIMAL(28,2)) AS profit_fc, d.country_id, d.date,
         coalesce(d.quantity * u.u, 0.0) AS profit,
         CAST(d.product_id AS VARCHAR) || '_' || CAST(d.country_id AS VARCHAR) || '_' || strftime(d.date, '%Y%m%d') AS id
  FROM d d LEFT JOIN u u ON d.product_id = u.product_id AND d.country_id = u.country_id
       AND CAST(date_trunc('month', d.date) AS DATE) = u.month
)
SELECT pr.brand_id, CAST(date_trunc('month', a.date) AS DATE) AS month, a.country_id,
       sum(a.profit) AS profit, CAST(sum(a.quantity) AS BIGINT) AS quantity, count(*) AS num_rows
FROM alloc a LEFT JOIN products pr ON pr.id = a.product_id
GROUP BY ALL
