WITH input AS (SELECT * FROM loans WHERE loan_id IS NOT NULL),
bounds AS (SELECT date_trunc('month', min(ingestion_timestamp))::DATE AS lo, date_trunc('month', max(ingestion_timestamp))::DATE AS hi FROM input),
months AS (SELECT last_day(m::DATE) AS month_end FROM bounds, unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 MONTH)) AS g(m)),
known AS (
  SELECT month_end, loan_type, loan_status, loan_amount, row_number() OVER (
    PARTITION BY month_end, loan_id
    ORDER BY ingestion_timestamp DESC, created_at DESC NULLS LAST, loan_status DESC NULLS LAST, loan_type DESC NULLS LAST, loan_amount DESC NULLS LAST) AS n
  FROM months JOIN input ON ingestion_timestamp::DATE <= month_end)
SELECT month_end, loan_type, loan_status, count(*) AS loan_count, sum(loan_amount) AS total_sanctioned
FROM known WHERE n = 1 GROUP BY month_end, loan_type, loan_status
