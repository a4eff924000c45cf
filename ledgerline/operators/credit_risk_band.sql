SELECT loan_id, credit_score, CASE WHEN credit_score >= 750 THEN 'low_risk' WHEN credit_score >= 650 THEN 'medium_risk' WHEN credit_score >= 550 THEN 'high_risk' ELSE 'very_high_risk' END AS risk_category
FROM loans
