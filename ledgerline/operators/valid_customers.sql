SELECT customer_id, kyc_status, coalesce(customer_id IS NOT NULL AND kyc_status IN ('verified', 'pending', 'rejected'), false) AS is_valid
FROM bank_customers
