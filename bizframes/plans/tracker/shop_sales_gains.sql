WITH parsed AS (
  SELECT feed, file_name, row_no, cells,
         regexp_full_match(file_name, 'Seller_Hub-Insights---Live_Board---Shop_Sales-Gross-([0-9]{4}.[0-9]{2}.[0-9]{2})(\s*\(([0-9]*)\))?.xlsx') AS name_ok,
         CAST(try_strptime(regexp_extract(file_name, '^Seller_Hub-Insights---Live_Board---Shop_Sales-Gross-([0-9]{4}.[0-9]{2}.[0-9]{2})', 1), '%Y.%m.%d') AS DATE) AS report_date,
         coalesce(TRY_CAST(nullif(regexp_extract(file_name, '(\s*\(([0-9]*)\))?.xlsx$', 2), '') AS INTEGER), 0) AS copy_no
  FROM report_rows
), listed AS (
  SELECT feed, file_name, report_date, copy_no, cells[2] AS shop_id,
         CASE WHEN regexp_full_match(replace(cells[4], ',', ''), '[0-9]+') THEN TRY_CAST(replace(cells[4], ',', '') AS BIGINT) END AS gross_sales,
         row_number() OVER (PARTITION BY feed, file_name, cells[2] ORDER BY row_no) AS nth
  FROM parsed
  WHERE name_ok AND report_date IS NOT NULL AND row_no >= 1 AND cells[1] IS DISTINCT FROM 'Total' AND cells[2] <> ''
), ranked AS (
  SELECT *, lag(gross_sales) OVER (PARTITION BY feed, report_date, shop_id ORDER BY copy_no, file_name) AS previous_sales
  FROM listed WHERE nth = 1
)
SELECT feed, file_name, shop_id, report_date, copy_no, gross_sales, previous_sales, gross_sales - previous_sales AS gain
FROM ranked
