SELECT *, CASE WHEN total_principal > 0 THEN total_interest / total_principal * 100 ELSE 0 END AS interest_cost_pct
FROM (SELECT deposit_type, sum(principal_amount) AS total_principal, sum(interest_earned) AS total_interest FROM deposits GROUP BY deposit_type)
