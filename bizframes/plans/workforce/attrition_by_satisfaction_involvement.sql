WITH stacked AS (
  SELECT 'Job Satisfaction' AS category, JobSatisfaction AS metric, Attrition FROM employees
  UNION ALL
  SELECT 'Job Involvement', JobInvolvement, Attrition FROM employees
)
SELECT category, CAST(metric AS INTEGER) AS metric, count(*) AS num_employees,
       count(*) FILTER (WHERE Attrition = 'Yes') AS num_employees_quit,
       CAST(count(*) FILTER (WHERE Attrition = 'Yes') AS DOUBLE) / count(*) AS attrition_rate
FROM stacked
GROUP BY category, metric
ORDER BY category, metric NULLS FIRST
