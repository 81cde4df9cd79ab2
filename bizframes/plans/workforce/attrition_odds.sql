SELECT CAST(count(*) FILTER (WHERE Attrition = 'Yes') AS DOUBLE)
       / nullif(count(*) FILTER (WHERE Attrition = 'No'), 0) AS attrition_odds
FROM employees
