WITH current_loans AS (
SELECT loan_id, customer_id, loan_type, loan_amount, interest_rate, tenure_months, emi_amount, sanctioned_date, maturity_date, loan_status, credit_score, collateral_type, processing_fee, gst_amount, total_payable, created_at, source_file, ingestion_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY ingestion_timestamp DESC, created_at DESC NULLS LAST, loan_id DESC NULLS LAST, customer_id DESC NULLS LAST, loan_type DESC NULLS LAST, loan_amount DESC NULLS LAST, interest_rate DESC NULLS LAST, tenure_months DESC NULLS LAST, emi_amount DESC NULLS LAST, sanctioned_date DESC NULLS LAST, maturity_date DESC NULLS LAST, loan_status DESC NULLS LAST, credit_score DESC NULLS LAST, collateral_type DESC NULLS LAST, processing_fee DESC NULLS LAST, gst_amount DESC NULLS LAST, total_payable DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST) AS rn
  FROM loans WHERE loan_id IS NOT NULL)
WHERE rn = 1),
current_deposits AS (
SELECT deposit_id, customer_id, deposit_type, principal_amount, interest_rate, tenure_months, maturity_amount, interest_earned, start_date, maturity_date, auto_renewal, premature_withdrawal, penalty_amount, nominee_name, relationship, created_at, source_file, ingestion_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY deposit_id ORDER BY ingestion_timestamp DESC, created_at DESC NULLS LAST, deposit_id DESC NULLS LAST, customer_id DESC NULLS LAST, deposit_type DESC NULLS LAST, principal_amount DESC NULLS LAST, interest_rate DESC NULLS LAST, tenure_months DESC NULLS LAST, maturity_amount DESC NULLS LAST, interest_earned DESC NULLS LAST, start_date DESC NULLS LAST, maturity_date DESC NULLS LAST, auto_renewal DESC NULLS LAST, premature_withdrawal DESC NULLS LAST, penalty_amount DESC NULLS LAST, nominee_name DESC NULLS LAST, relationship DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST) AS rn
  FROM deposits WHERE deposit_id IS NOT NULL)
WHERE rn = 1),
paid AS (
  SELECT date_trunc('month', sanctioned_date) + to_months(k::INTEGER) AS month, emi_amount AS paid_in, 0 AS paid_out, 0 AS renewing
  FROM current_loans, unnest(range(1, tenure_months + 1)) AS g(k)
  WHERE loan_status = 'active' AND emi_amount IS NOT NULL AND sanctioned_date IS NOT NULL),
due AS (
  SELECT date_trunc('month', maturity_date) AS month, 0 AS paid_in,
    CASE WHEN coalesce(auto_renewal, false) THEN 0 ELSE maturity_amount END AS paid_out, CASE WHEN auto_renewal THEN maturity_amount ELSE 0 END AS renewing
  FROM current_deposits WHERE maturity_date > $AS_OF AND NOT coalesce(premature_withdrawal, false) AND maturity_amount IS NOT NULL),
flows AS (SELECT * FROM paid WHERE month >= date_trunc('month', $AS_OF) UNION ALL SELECT * FROM due),
months AS (
  SELECT m AS month FROM (SELECT max(month) AS last FROM flows),
    unnest(generate_series(date_trunc('month', $AS_OF)::TIMESTAMP, coalesce(last, date_trunc('month', $AS_OF))::TIMESTAMP, INTERVAL 1 MONTH)) AS g(m)),
sums AS (
  SELECT m.month, coalesce(sum(paid_in), 0)::DOUBLE AS paid_in, coalesce(sum(paid_out), 0)::DOUBLE AS paid_out, coalesce(sum(renewing), 0)::DOUBLE AS renewing
  FROM months m LEFT JOIN flows f ON f.month = m.month GROUP BY m.month)
SELECT strftime(month, '%Y-%m') AS month, paid_in AS instalments_in, paid_out AS deposits_out, renewing AS deposits_renewing,
  paid_in - paid_out AS net_flow, sum(paid_in - paid_out) OVER (ORDER BY month) AS cumulative_flow
FROM sums
