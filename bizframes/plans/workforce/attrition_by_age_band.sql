SELECT age_group, count(*) AS num_employees_quit
FROM (
  SELECT CASE WHEN Age < 25 THEN '<25'
              WHEN Age >= 25 AND Age < 34 THEN '25-34'
              WHEN Age >= 35 AND Age < 44 THEN '35-44'
              WHEN Age >= 45 AND Age < 54 THEN '45-54'
              ELSE '>54' END AS age_group
  FROM employees WHERE Attrition = 'Yes'
) t
GROUP BY age_group
ORDER BY age_group COLLATE "C"
