SELECT *, CASE WHEN prev_month_amount > 0 THEN (amount_sanctioned - prev_month_amount) / prev_month_amount * 100 ELSE 0 END AS mom_growth_pct
FROM (SELECT *, lag(amount_sanctioned) OVER (PARTITION BY loan_type ORDER BY sanction_year_month ASC NULLS FIRST) AS prev_month_amount FROM (SELECT strftime(sanctioned_date, '%Y-%m') AS sanction_year_month, loan_type, sum(loan_amount) AS amount_sanctioned
FROM loans GROUP BY 1, 2))
