SELECT loan_id, loan_amount, CASE WHEN loan_amount <= 100000 THEN 'small' WHEN loan_amount <= 500000 THEN 'medium' ELSE 'large' END AS loan_category
FROM loans
