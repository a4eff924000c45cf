WITH x AS (
  SELECT strftime(sanctioned_date, '%Y-%m') AS sanction_year_month, loan_type, loan_amount,
    coalesce(ingestion_timestamp >= $LATE_CUTOFF AND sanctioned_date < CAST(date_trunc('month', $LATE_CUTOFF) AS DATE), false) AS late
  FROM loans)
SELECT sanction_year_month, loan_type,
  count(*) FILTER (WHERE late) AS late_rows,
  sum(loan_amount) FILTER (WHERE late) AS late_amount,
  count(*) AS group_rows
FROM x GROUP BY 1, 2 HAVING count(*) FILTER (WHERE late) > 0
