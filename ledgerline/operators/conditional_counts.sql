SELECT loan_type,
  count(*) FILTER (WHERE loan_status = 'defaulted') AS defaulted_count,
  count(*) FILTER (WHERE risk_category = 'high_risk') AS high_risk_count
FROM (SELECT *, CASE WHEN loan_amount <= 100000 THEN 'small' WHEN loan_amount <= 500000 THEN 'medium' ELSE 'large' END AS loan_category, CASE WHEN credit_score >= 750 THEN 'low_risk' WHEN credit_score >= 650 THEN 'medium_risk' WHEN credit_score >= 550 THEN 'high_risk' ELSE 'very_high_risk' END AS risk_category, CAST(date_diff('day', sanctioned_date, $AS_OF) AS INTEGER) AS days_since_sanction
FROM loans) GROUP BY loan_type
