WITH c AS (
  SELECT DISTINCT customer_id FROM bank_customers
  WHERE customer_id IS NOT NULL AND kyc_status IN ('verified', 'pending', 'rejected')),
l AS (SELECT customer_id, count(loan_id) AS loans, sum(loan_amount) AS sanctioned FROM loans GROUP BY customer_id),
d AS (SELECT customer_id, count(deposit_id) AS deposits, sum(principal_amount) AS principal FROM deposits GROUP BY customer_id),
x AS (
  SELECT coalesce(l.loans, 0) AS loans, coalesce(d.deposits, 0) AS deposits,
    coalesce(l.sanctioned, 0) AS sanctioned, coalesce(d.principal, 0) AS principal
  FROM c LEFT JOIN l ON c.customer_id = l.customer_id LEFT JOIN d ON c.customer_id = d.customer_id)
SELECT CASE WHEN loans > 0 AND deposits > 0 THEN 'both' WHEN loans > 0 THEN 'loans_only'
            WHEN deposits > 0 THEN 'deposits_only' ELSE 'none' END AS holding,
  count(*) AS customer_count, sum(sanctioned) AS total_sanctioned, sum(principal) AS total_principal
FROM x GROUP BY 1
