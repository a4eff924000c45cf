SELECT strftime(maturity_date, '%Y-%m') AS maturity_month, deposit_type,
  count(deposit_id) AS deposit_count,
  sum(principal_amount) AS principal_due,
  sum(maturity_amount) AS maturity_value_due,
  count(*) FILTER (WHERE auto_renewal) AS auto_renewal_count
FROM deposits
WHERE date_diff('day', $AS_OF, maturity_date) > 0
GROUP BY 1, 2
