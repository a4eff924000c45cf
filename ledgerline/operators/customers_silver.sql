SELECT *, string_split(email, '@')[2] AS email_domain
FROM bank_customers
WHERE customer_id IS NOT NULL AND kyc_status IN ('verified', 'pending', 'rejected')
