SELECT deposit_id, days_to_maturity, CASE WHEN days_to_maturity <= 0 THEN 'matured' WHEN days_to_maturity <= 30 THEN 'maturing_soon' ELSE 'active' END AS maturity_status
FROM (SELECT deposit_id, CAST(date_diff('day', $AS_OF, maturity_date) AS INTEGER) AS days_to_maturity FROM deposits)
