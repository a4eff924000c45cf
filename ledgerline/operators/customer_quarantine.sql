SELECT *, CASE WHEN customer_id IS NULL THEN 'missing_id' ELSE 'invalid_kyc_status' END AS reason
FROM bank_customers
WHERE NOT coalesce(customer_id IS NOT NULL AND kyc_status IN ('verified', 'pending', 'rejected'), false)
