WITH versions AS (SELECT DISTINCT loan_id, ingestion_timestamp, created_at, loan_status FROM loans WHERE loan_id IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY ingestion_timestamp NULLS FIRST, created_at NULLS FIRST, loan_status NULLS FIRST) AS n FROM versions),
moves AS (
  SELECT a.loan_status AS from_status, b.loan_status AS to_status, epoch_us(b.ingestion_timestamp) - epoch_us(a.ingestion_timestamp) AS us
  FROM numbered a JOIN numbered b ON a.loan_id = b.loan_id AND b.n = a.n + 1)
SELECT from_status, to_status, count(*) AS move_count, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS move_share_pct, avg(us) / 86400e6 AS avg_days
FROM moves GROUP BY from_status, to_status
