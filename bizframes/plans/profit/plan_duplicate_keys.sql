WITH c AS (
  SELECT sku, month, year, country_id, count(*) AS n FROM profit_plan GROUP BY ALL HAVING count(*) > 1
)
SELECT p.workbook, p.sheet, p.row_no, p.sku, p.month, p.year, p.country_id, c.n AS occurrences
FROM profit_plan p JOIN c ON p.sku IS NOT DISTINCT FROM c.sku AND p.month = c.month AND p.year = c.year
     AND p.country_id = c.country_id
