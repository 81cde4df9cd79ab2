SELECT * FROM employees ORDER BY MonthlyIncome DESC, EmployeeID ASC LIMIT 10
