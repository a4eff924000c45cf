WITH per_customer AS (
  SELECT customer_id, count(loan_id) AS loan_count, sum(loan_amount) AS total_sanctioned,
    sum(CASE WHEN loan_status = 'active' THEN loan_amount ELSE 0 END) AS active_portfolio_value
  FROM loans WHERE customer_id IS NOT NULL GROUP BY customer_id),
top AS (SELECT * FROM per_customer ORDER BY total_sanctioned DESC NULLS LAST, customer_id LIMIT 20)
SELECT top.*,
  CASE WHEN (SELECT sum(loan_amount) FROM loans) <> 0
       THEN total_sanctioned / (SELECT sum(loan_amount) FROM loans) * 100 END AS book_share_pct
FROM top
