WITH counting AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, ingestion_timestamp ORDER BY updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, date_of_birth DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST, postal_code DESC NULLS LAST, account_type DESC NULLS LAST, kyc_status DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, source_file DESC NULLS LAST) AS n
    FROM bank_customers WHERE customer_id IS NOT NULL)
  WHERE n = 1),
marked AS (SELECT *, customer_id IS NOT DISTINCT FROM lag(customer_id) OVER w AND first_name IS NOT DISTINCT FROM lag(first_name) OVER w AND last_name IS NOT DISTINCT FROM lag(last_name) OVER w AND email IS NOT DISTINCT FROM lag(email) OVER w AND phone IS NOT DISTINCT FROM lag(phone) OVER w AND date_of_birth IS NOT DISTINCT FROM lag(date_of_birth) OVER w AND address IS NOT DISTINCT FROM lag(address) OVER w AND city IS NOT DISTINCT FROM lag(city) OVER w AND state IS NOT DISTINCT FROM lag(state) OVER w AND country IS NOT DISTINCT FROM lag(country) OVER w AND postal_code IS NOT DISTINCT FROM lag(postal_code) OVER w AND account_type IS NOT DISTINCT FROM lag(account_type) OVER w AND kyc_status IS NOT DISTINCT FROM lag(kyc_status) OVER w AS unchanged FROM counting WINDOW w AS (PARTITION BY customer_id ORDER BY ingestion_timestamp))
SELECT customer_id, first_name, last_name, email, phone, date_of_birth, address, city, state, country, postal_code, account_type, kyc_status, created_at, updated_at, source_file, ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp) AS valid_to
FROM marked WHERE NOT unchanged
