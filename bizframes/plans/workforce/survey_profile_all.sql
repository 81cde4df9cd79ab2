SELECT es.*, ms.JobInvolvement, ms.PerformanceRating
FROM employees e
JOIN employee_surveys es ON e.EmployeeID = es.EmployeeID
JOIN manager_surveys ms ON e.EmployeeID = ms.EmployeeID
