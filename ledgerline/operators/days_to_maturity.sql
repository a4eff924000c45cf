SELECT deposit_id, maturity_date, CAST(date_diff('day', $AS_OF, maturity_date) AS INTEGER) AS days_to_maturity
FROM deposits
