SELECT *, CASE WHEN loan_count > 0 THEN default_count / loan_count * 100 ELSE 0 END AS default_rate_pct
FROM (SELECT loan_type, count(loan_id) AS loan_count, count(*) FILTER (WHERE loan_status = 'defaulted') AS default_count FROM loans GROUP BY loan_type)
