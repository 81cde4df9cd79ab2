SELECT workbook, sku, count(*) AS num_rows
FROM profit_plan p
WHERE NOT EXISTS (SELECT 1 FROM products pr WHERE pr.product_sku = p.sku)
GROUP BY ALL
