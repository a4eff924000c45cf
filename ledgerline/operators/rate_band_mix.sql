WITH p AS (
  SELECT 'loan' AS product, loan_id AS product_id, loan_amount AS amount, interest_rate FROM loans
  UNION ALL
  SELECT 'deposit', deposit_id, principal_amount, interest_rate FROM deposits)
SELECT product,
  CASE WHEN interest_rate IS NULL THEN 'unknown' WHEN interest_rate < 0 THEN 'below_0'
       WHEN interest_rate < 4 THEN '0-4' WHEN interest_rate < 6 THEN '4-6' WHEN interest_rate < 8 THEN '6-8'
       WHEN interest_rate < 10 THEN '8-10' WHEN interest_rate < 12 THEN '10-12' WHEN interest_rate < 15 THEN '12-15'
       WHEN interest_rate < 20 THEN '15-20' ELSE '20+' END AS rate_band,
  count(product_id) AS product_count, sum(amount) AS total_amount, avg(interest_rate) AS avg_rate
FROM p GROUP BY 1, 2
