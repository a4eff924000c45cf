SELECT 'customer' AS entity, customer_id AS record_id, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS version_count
FROM (SELECT customer_id, first_name, last_name, email, phone, date_of_birth, address, city, state, country, postal_code, account_type, kyc_status, created_at, updated_at, count(*) AS n FROM bank_customers WHERE customer_id IS NOT NULL GROUP BY customer_id, first_name, last_name, email, phone, date_of_birth, address, city, state, country, postal_code, account_type, kyc_status, created_at, updated_at)
GROUP BY customer_id HAVING sum(n) >= 2
UNION ALL
SELECT 'loan' AS entity, loan_id AS record_id, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS version_count
FROM (SELECT loan_id, customer_id, loan_type, loan_amount, interest_rate, tenure_months, emi_amount, sanctioned_date, maturity_date, loan_status, credit_score, collateral_type, processing_fee, gst_amount, total_payable, created_at, count(*) AS n FROM loans WHERE loan_id IS NOT NULL GROUP BY loan_id, customer_id, loan_type, loan_amount, interest_rate, tenure_months, emi_amount, sanctioned_date, maturity_date, loan_status, credit_score, collateral_type, processing_fee, gst_amount, total_payable, created_at)
GROUP BY loan_id HAVING sum(n) >= 2
UNION ALL
SELECT 'deposit' AS entity, deposit_id AS record_id, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS version_count
FROM (SELECT deposit_id, customer_id, deposit_type, principal_amount, interest_rate, tenure_months, maturity_amount, interest_earned, start_date, maturity_date, auto_renewal, premature_withdrawal, penalty_amount, nominee_name, relationship, created_at, count(*) AS n FROM deposits WHERE deposit_id IS NOT NULL GROUP BY deposit_id, customer_id, deposit_type, principal_amount, interest_rate, tenure_months, maturity_amount, interest_earned, start_date, maturity_date, auto_renewal, premature_withdrawal, penalty_amount, nominee_name, relationship, created_at)
GROUP BY deposit_id HAVING sum(n) >= 2
