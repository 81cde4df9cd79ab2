WITH r AS (
  SELECT product_id, country_id, CAST(date_trunc('month', date) AS DATE) AS month, quantity,
         CASE WHEN isnan(unit_profit) THEN NULL ELSE unit_profit END AS up
  FROM unit_profit
), v AS (
  SELECT product_id, country_id, month, quantity, up, count(*) AS n FROM r GROUP BY ALL
)
SELECT product_id, country_id, month, CAST(sum(n) AS BIGINT) AS num_rows, count(*) AS num_versions
FROM v GROUP BY product_id, country_id, month HAVING count(*) > 1
