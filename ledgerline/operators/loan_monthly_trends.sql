SELECT *, CASE WHEN prev_month_amount > 0 THEN (amount_sanctioned - prev_month_amount) / prev_month_amount * 100 ELSE 0 END AS mom_growth_pct
FROM (SELECT *, lag(amount_sanctioned) OVER (PARTITION BY loan_type ORDER BY sanction_year_month ASC NULLS FIRST) AS prev_month_amount FROM (SELECT strftime(sanctioned_date, '%Y-%m') AS sanction_year_month, loan_type,
  count(loan_id) AS loans_sanctioned,
  sum(loan_amount) AS amount_sanctioned,
  avg(interest_rate) AS avg_rate,
  count(*) FILTER (WHERE risk_category = 'high_risk') AS high_risk_count
FROM (SELECT *, CASE WHEN loan_amount <= 100000 THEN 'small' WHEN loan_amount <= 500000 THEN 'medium' ELSE 'large' END AS loan_category, CASE WHEN credit_score >= 750 THEN 'low_risk' WHEN credit_score >= 650 THEN 'medium_risk' WHEN credit_score >= 550 THEN 'high_risk' ELSE 'very_high_risk' END AS risk_category, CAST(date_diff('day', sanctioned_date, $AS_OF) AS INTEGER) AS days_since_sanction
FROM loans)
GROUP BY 1, 2))
