SELECT product_id, country_id, CAST(date_trunc('month', report_date) AS DATE) AS month,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM daily_sales
WHERE report_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-15'
GROUP BY ALL
