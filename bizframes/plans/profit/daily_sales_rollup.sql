SELECT product_id, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(quantity_fc) AS BIGINT) AS quantity_fc, CAST(sum(revenue_fc) AS DECIMAL(28,2)) AS revenue_fc,
       CAST(sum(profit_fc) AS DECIMAL(28,2)) AS profit_fc, country_id, report_date AS date
FROM daily_sales
WHERE report_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-15'
GROUP BY product_id, country_id, report_date
