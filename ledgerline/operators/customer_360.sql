WITH c AS (SELECT *, string_split(email, '@')[2] AS email_domain
FROM bank_customers
WHERE customer_id IS NOT NULL AND kyc_status IN ('verified', 'pending', 'rejected')),
l AS (SELECT customer_id, count(loan_id) AS loan_count, sum(loan_amount) AS total_sanctioned,
        sum(CASE WHEN loan_status = 'active' THEN loan_amount ELSE 0 END) AS active_portfolio_value,
        count(*) FILTER (WHERE loan_status = 'defaulted') AS default_count
      FROM loans GROUP BY customer_id),
d AS (SELECT customer_id, count(deposit_id) AS deposit_count, sum(principal_amount) AS total_principal,
        sum(interest_earned) AS total_interest
      FROM deposits GROUP BY customer_id)
SELECT c.*,
  coalesce(l.loan_count, 0)::BIGINT AS loan_count,
  coalesce(l.total_sanctioned, 0)::DOUBLE AS total_sanctioned,
  coalesce(l.active_portfolio_value, 0)::DOUBLE AS active_portfolio_value,
  coalesce(l.default_count, 0)::BIGINT AS default_count,
  coalesce(d.deposit_count, 0)::BIGINT AS deposit_count,
  coalesce(d.total_principal, 0)::DOUBLE AS total_principal,
  coalesce(d.total_interest, 0)::DOUBLE AS total_interest
FROM c LEFT JOIN l ON c.customer_id = l.customer_id LEFT JOIN d ON c.customer_id = d.customer_id
