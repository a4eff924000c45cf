WITH current_customers AS (
SELECT customer_id, first_name, last_name, email, phone, date_of_birth, address, city, state, country, postal_code, account_type, kyc_status, created_at, updated_at, source_file, ingestion_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC, updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, date_of_birth DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST, postal_code DESC NULLS LAST, account_type DESC NULLS LAST, kyc_status DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, source_file DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST) AS rn
  FROM bank_customers WHERE customer_id IS NOT NULL)
WHERE rn = 1),
current_loans AS (
SELECT loan_id, customer_id, loan_type, loan_amount, interest_rate, tenure_months, emi_amount, sanctioned_date, maturity_date, loan_status, credit_score, collateral_type, processing_fee, gst_amount, total_payable, created_at, source_file, ingestion_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY ingestion_timestamp DESC, created_at DESC NULLS LAST, loan_id DESC NULLS LAST, customer_id DESC NULLS LAST, loan_type DESC NULLS LAST, loan_amount DESC NULLS LAST, interest_rate DESC NULLS LAST, tenure_months DESC NULLS LAST, emi_amount DESC NULLS LAST, sanctioned_date DESC NULLS LAST, maturity_date DESC NULLS LAST, loan_status DESC NULLS LAST, credit_score DESC NULLS LAST, collateral_type DESC NULLS LAST, processing_fee DESC NULLS LAST, gst_amount DESC NULLS LAST, total_payable DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST) AS rn
  FROM loans WHERE loan_id IS NOT NULL)
WHERE rn = 1),
current_deposits AS (
SELECT deposit_id, customer_id, deposit_type, principal_amount, interest_rate, tenure_months, maturity_amount, interest_earned, start_date, maturity_date, auto_renewal, premature_withdrawal, penalty_amount, nominee_name, relationship, created_at, source_file, ingestion_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY deposit_id ORDER BY ingestion_timestamp DESC, created_at DESC NULLS LAST, deposit_id DESC NULLS LAST, customer_id DESC NULLS LAST, deposit_type DESC NULLS LAST, principal_amount DESC NULLS LAST, interest_rate DESC NULLS LAST, tenure_months DESC NULLS LAST, maturity_amount DESC NULLS LAST, interest_earned DESC NULLS LAST, start_date DESC NULLS LAST, maturity_date DESC NULLS LAST, auto_renewal DESC NULLS LAST, premature_withdrawal DESC NULLS LAST, penalty_amount DESC NULLS LAST, nominee_name DESC NULLS LAST, relationship DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST) AS rn
  FROM deposits WHERE deposit_id IS NOT NULL)
WHERE rn = 1),
lent AS (SELECT customer_id, count(*) AS n, coalesce(sum(loan_amount), 0) AS total FROM current_loans WHERE loan_status = 'active' GROUP BY customer_id),
held AS (
  SELECT customer_id, count(*) AS n, coalesce(sum(principal_amount), 0) AS total FROM current_deposits
  WHERE (maturity_date > $AS_OF OR maturity_date IS NULL) AND NOT coalesce(premature_withdrawal, false) GROUP BY customer_id)
SELECT c.customer_id, c.kyc_status, coalesce(l.n, 0) AS active_loans, coalesce(l.total, 0) AS loan_exposure,
  coalesce(h.n, 0) AS running_deposits, coalesce(h.total, 0) AS deposit_balance
FROM current_customers c LEFT JOIN lent l ON l.customer_id = c.customer_id LEFT JOIN held h ON h.customer_id = c.customer_id
WHERE c.kyc_status IS DISTINCT FROM 'verified' AND (l.n > 0 OR h.n > 0)
