SELECT *, CASE WHEN loan_count > 0 THEN default_count / loan_count * 100 ELSE 0 END AS default_rate_pct
FROM (
  SELECT CAST(year(sanctioned_date) AS INTEGER) AS sanction_year, loan_type,
    count(loan_id) AS loan_count,
    sum(loan_amount) AS total_sanctioned,
    count(*) FILTER (WHERE loan_status = 'defaulted') AS default_count,
    sum(CASE WHEN loan_status = 'defaulted' THEN loan_amount ELSE 0 END) AS default_amount
  FROM loans
  GROUP BY 1, 2)
