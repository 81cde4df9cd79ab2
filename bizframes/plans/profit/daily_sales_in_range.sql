SELECT * FROM daily_sales WHERE report_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-15'
