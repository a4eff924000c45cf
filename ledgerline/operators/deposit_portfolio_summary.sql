SELECT *, CASE WHEN total_principal > 0 THEN total_interest / total_principal * 100 ELSE 0 END AS interest_cost_pct
FROM (SELECT deposit_type, maturity_status,
  count(deposit_id) AS deposit_count,
  sum(principal_amount) AS total_principal,
  sum(interest_earned) AS total_interest,
  sum(maturity_amount) AS total_maturity_value,
  avg(interest_rate) AS avg_interest_rate,
  avg(days_to_maturity) AS avg_days_remaining,
  sum(CASE WHEN auto_renewal THEN principal_amount ELSE 0 END) AS auto_renewal_value,
  count(*) FILTER (WHERE premature_withdrawal) AS premature_withdrawal_count
FROM (SELECT *, CASE WHEN days_to_maturity <= 0 THEN 'matured' WHEN days_to_maturity <= 30 THEN 'maturing_soon' ELSE 'active' END AS maturity_status, principal_amount * interest_rate / 100 AS annual_interest_earned
FROM (SELECT *, CAST(date_diff('day', $AS_OF, maturity_date) AS INTEGER) AS days_to_maturity FROM deposits))
GROUP BY deposit_type, maturity_status)
