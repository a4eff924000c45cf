SELECT deposit_id, customer_id, deposit_type, principal_amount, interest_rate, tenure_months, maturity_amount, interest_earned, start_date, maturity_date, auto_renewal, premature_withdrawal, penalty_amount, nominee_name, relationship, created_at, source_file, ingestion_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY deposit_id ORDER BY ingestion_timestamp DESC, created_at DESC NULLS LAST, deposit_id DESC NULLS LAST, customer_id DESC NULLS LAST, deposit_type DESC NULLS LAST, principal_amount DESC NULLS LAST, interest_rate DESC NULLS LAST, tenure_months DESC NULLS LAST, maturity_amount DESC NULLS LAST, interest_earned DESC NULLS LAST, start_date DESC NULLS LAST, maturity_date DESC NULLS LAST, auto_renewal DESC NULLS LAST, premature_withdrawal DESC NULLS LAST, penalty_amount DESC NULLS LAST, nominee_name DESC NULLS LAST, relationship DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST) AS rn
  FROM deposits WHERE deposit_id IS NOT NULL)
WHERE rn = 1
