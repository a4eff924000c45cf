SELECT loan_type,
  sum(CASE WHEN loan_status = 'active' THEN loan_amount ELSE 0 END) AS active_amount,
  sum(CASE WHEN loan_status = 'defaulted' THEN loan_amount ELSE 0 END) AS defaulted_amount
FROM loans GROUP BY loan_type
