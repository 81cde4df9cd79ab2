WITH es AS (
  SELECT e.Attrition, s.* FROM employees e JOIN employee_surveys s ON e.EmployeeID = s.EmployeeID
), ms AS (
  SELECT e.Attrition, m.* FROM employees e JOIN manager_surveys m ON e.EmployeeID = m.EmployeeID
), stacked AS (
  SELECT 'Environment Satisfaction' AS category, EnvironmentSatisfaction AS metric, Attrition FROM es
  UNION ALL SELECT 'Job Satisfaction', JobSatisfaction, Attrition FROM es
  UNION ALL SELECT 'Work Life Balance', WorkLifeBalance, Attrition FROM es
  UNION ALL SELECT 'Job Involvement', JobInvolvement, Attrition FROM ms
  UNION ALL SELECT 'Performance Rating', PerformanceRating, Attrition FROM ms
)
SELECT category, CAST(metric AS INTEGER) AS metric, count(*) AS num_employees,
       count(*) FILTER (WHERE Attrition = 'Yes') AS num_employees_quit,
       CAST(count(*) FILTER (WHERE Attrition = 'Yes') AS DOUBLE) / count(*) AS attrition_rate
FROM stacked
GROUP BY category, metric
ORDER BY category, metric NULLS FIRST
