SELECT customer_id, email, string_split(email, '@')[2] AS email_domain
FROM bank_customers
