SELECT Department, count(*) AS num_employees,
       count(*) FILTER (WHERE Attrition = 'Yes') AS num_employees_quit,
       CAST(count(*) FILTER (WHERE Attrition = 'Yes') AS DOUBLE) / count(*) AS attrition_rate
FROM employees
GROUP BY Department
