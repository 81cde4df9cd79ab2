SELECT * FROM employees ORDER BY EmployeeID
