SELECT loan_id, customer_id, loan_type, loan_amount, interest_rate, tenure_months, emi_amount, sanctioned_date, maturity_date, loan_status, credit_score, collateral_type, processing_fee, gst_amount, total_payable, created_at, source_file, ingestion_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY ingestion_timestamp DESC, created_at DESC NULLS LAST, loan_id DESC NULLS LAST, customer_id DESC NULLS LAST, loan_type DESC NULLS LAST, loan_amount DESC NULLS LAST, interest_rate DESC NULLS LAST, tenure_months DESC NULLS LAST, emi_amount DESC NULLS LAST, sanctioned_date DESC NULLS LAST, maturity_date DESC NULLS LAST, loan_status DESC NULLS LAST, credit_score DESC NULLS LAST, collateral_type DESC NULLS LAST, processing_fee DESC NULLS LAST, gst_amount DESC NULLS LAST, total_payable DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST) AS rn
  FROM loans WHERE loan_id IS NOT NULL)
WHERE rn = 1
