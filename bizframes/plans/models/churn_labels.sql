SELECT id, tenure, monthly_spend,
       CASE WHEN tenure < 12 AND monthly_spend > 50 THEN 1 ELSE 0 END AS churn
FROM subscribers
