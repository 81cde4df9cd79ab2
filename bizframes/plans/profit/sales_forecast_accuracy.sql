WITH lines AS (
  SELECT product_id, country_id, report_date,
         CASE WHEN quantity_fc IS NOT NULL THEN quantity END AS q, CASE WHEN quantity IS NOT NULL THEN quantity_fc END AS qf,
         CASE WHEN revenue_fc IS NOT NULL THEN revenue END AS r, CASE WHEN revenue IS NOT NULL THEN revenue_fc END AS rf
  FROM daily_sales
), days AS (
  SELECT product_id, country_id, report_date, sum(q) AS q, sum(qf) AS qf, sum(r) AS r, sum(rf) AS rf FROM lines GROUP BY ALL
)
SELECT p.brand_id, d.country_id, CAST(date_trunc('month', d.report_date) AS DATE) AS month,
       CAST(sum(q) AS BIGINT) AS actual_quantity, CAST(sum(qf) AS BIGINT) AS forecast_quantity,
       CAST(sum(abs(q - qf)) AS DOUBLE) / nullif(CAST(sum(q) AS DOUBLE), 0) AS quantity_error,
       CAST(sum(r) AS DECIMAL(38,2)) AS actual_revenue, CAST(sum(rf) AS DECIMAL(38,2)) AS forecast_revenue,
       CAST(sum(abs(r - rf)) AS DOUBLE) / nullif(CAST(sum(r) AS DOUBLE), 0) AS revenue_error
FROM days d LEFT JOIN products p ON p.id = d.product_id
GROUP BY ALL
