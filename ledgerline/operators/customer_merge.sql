SELECT customer_id, first_name, last_name, email, phone, date_of_birth, address, city, state, country, postal_code, account_type, kyc_status, created_at, updated_at, source_file, ingestion_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC, updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, date_of_birth DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST, postal_code DESC NULLS LAST, account_type DESC NULLS LAST, kyc_status DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, source_file DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST) AS rn
  FROM bank_customers WHERE customer_id IS NOT NULL)
WHERE rn = 1
