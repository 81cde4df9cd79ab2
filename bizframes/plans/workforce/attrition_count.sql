SELECT count(*) FILTER (WHERE Attrition = 'Yes') AS num_employees_quit FROM employees
