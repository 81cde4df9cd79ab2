WITH files AS (
  SELECT feed, file_name, min(landed_at) AS landed_at FROM report_rows GROUP BY feed, file_name
), parsed AS (
  SELECT *,
         regexp_full_match(file_name, 'Seller_Hub-Insights---Live_Board---Shop_Sales-Gross-([0-9]{4}.[0-9]{2}.[0-9]{2})(\s*\(([0-9]*)\))?.xlsx') AS name_ok,
         CAST(try_strptime(regexp_extract(file_name, '^Seller_Hub-Insights---Live_Board---Shop_Sales-Gross-([0-9]{4}.[0-9]{2}.[0-9]{2})', 1), '%Y.%m.%d') AS DATE) AS d,
         coalesce(TRY_CAST(nullif(regexp_extract(file_name, '(\s*\(([0-9]*)\))?.xlsx$', 2), '') AS INTEGER), 0) AS n
  FROM files
), versions AS (
  SELECT feed, file_name, landed_at, name_ok, name_ok AND d IS NOT NULL AS valid,
         CASE WHEN name_ok AND d IS NOT NULL THEN d END AS report_date,
         CASE WHEN name_ok AND d IS NOT NULL THEN n END AS copy_no
  FROM parsed
)
SELECT f.feed, f.file_name, f.landed_at,
       CASE WHEN NOT f.name_ok THEN 'bad_name' WHEN NOT f.valid THEN 'bad_date' ELSE 'superseded' END AS reason
FROM versions f
WHERE NOT f.valid OR EXISTS (
  SELECT 1 FROM versions g
  WHERE g.valid AND g.feed = f.feed
    AND (g.landed_at < f.landed_at OR (g.landed_at = f.landed_at AND g.file_name < f.file_name))
    AND (g.report_date > f.report_date OR (g.report_date = f.report_date AND
         (g.copy_no > f.copy_no OR (g.copy_no = f.copy_no AND g.file_name >= f.file_name)))))
