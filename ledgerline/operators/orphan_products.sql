WITH s AS (
  SELECT customer_id, bool_or(coalesce(kyc_status IN ('verified', 'pending', 'rejected'), false)) AS has_valid
  FROM bank_customers WHERE customer_id IS NOT NULL GROUP BY customer_id),
p AS (SELECT 'loan' AS product, loan_id AS product_id, customer_id FROM loans
      UNION ALL SELECT 'deposit', deposit_id, customer_id FROM deposits)
SELECT p.product, p.product_id, p.customer_id,
  CASE WHEN s.customer_id IS NULL THEN 'no_customer' ELSE 'invalid_customer' END AS reason
FROM p LEFT JOIN s ON p.customer_id = s.customer_id
WHERE s.has_valid IS NULL OR NOT s.has_valid
