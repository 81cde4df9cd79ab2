WITH usable AS (
  SELECT *, CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) < 858993460 AS is_test FROM houses WHERE sqft IS NOT NULL AND price IS NOT NULL
), moments AS (
  SELECT covar_pop(sqft, sqft) AS s11, covar_pop(sqft, year_built) AS s12, covar_pop(year_built, year_built) AS s22,
         covar_pop(sqft, price) AS s1y, covar_pop(year_built, price) AS s2y,
         avg(sqft) AS m1, avg(year_built) AS m2, avg(price) AS my
  FROM usable WHERE NOT is_test
), coef AS (
  SELECT (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
         (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2, m1, m2, my
  FROM moments
), model AS (
  SELECT b1, b2, my - b1 * m1 - b2 * m2 AS b0 FROM coef
)
SELECT b1 AS coef_sqft, b2 AS coef_year_built, b0 AS intercept,
       avg(CASE WHEN is_test THEN power(price - (b0 + b1 * sqft + b2 * year_built), 2) END) AS test_mse,
       count(*) FILTER (WHERE NOT is_test) AS num_train, count(*) FILTER (WHERE is_test) AS num_test
FROM usable, model
GROUP BY b1, b2, b0
