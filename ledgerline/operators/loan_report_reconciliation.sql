WITH s AS (SELECT loan_type, sum(loan_count) AS summary_count, sum(total_sanctioned) AS summary_amount FROM (SELECT *,
  CASE WHEN loan_count > 0 THEN default_count / loan_count * 100 ELSE 0 END AS default_rate_pct,
  CASE WHEN sum(total_sanctioned) OVER () <> 0 THEN total_sanctioned / sum(total_sanctioned) OVER () * 100 END AS portfolio_share_pct
FROM (SELECT loan_type, loan_status, risk_category, loan_category,
  count(loan_id) AS loan_count,
  sum(loan_amount) AS total_sanctioned,
  avg(loan_amount) AS avg_loan_size,
  sum(CASE WHEN loan_status = 'active' THEN loan_amount ELSE 0 END) AS active_portfolio_value,
  avg(interest_rate) AS avg_interest_rate,
  min(interest_rate) AS min_rate,
  max(interest_rate) AS max_rate,
  avg(credit_score) AS avg_credit_score,
  avg(days_since_sanction) AS avg_loan_age_days,
  count(*) FILTER (WHERE loan_status = 'defaulted') AS default_count,
  sum(CASE WHEN loan_status = 'defaulted' THEN loan_amount ELSE 0 END) AS default_amount
FROM (SELECT *, CASE WHEN loan_amount <= 100000 THEN 'small' WHEN loan_amount <= 500000 THEN 'medium' ELSE 'large' END AS loan_category, CASE WHEN credit_score >= 750 THEN 'low_risk' WHEN credit_score >= 650 THEN 'medium_risk' WHEN credit_score >= 550 THEN 'high_risk' ELSE 'very_high_risk' END AS risk_category, CAST(date_diff('day', sanctioned_date, $AS_OF) AS INTEGER) AS days_since_sanction
FROM loans)
GROUP BY loan_type, loan_status, risk_category, loan_category)) GROUP BY loan_type),
t AS (SELECT loan_type, sum(loans_sanctioned) AS trends_count, sum(amount_sanctioned) AS trends_amount FROM (SELECT *, CASE WHEN prev_month_amount > 0 THEN (amount_sanctioned - prev_month_amount) / prev_month_amount * 100 ELSE 0 END AS mom_growth_pct
FROM (SELECT *, lag(amount_sanctioned) OVER (PARTITION BY loan_type ORDER BY sanction_year_month ASC NULLS FIRST) AS prev_month_amount FROM (SELECT strftime(sanctioned_date, '%Y-%m') AS sanction_year_month, loan_type,
  count(loan_id) AS loans_sanctioned,
  sum(loan_amount) AS amount_sanctioned,
  avg(interest_rate) AS avg_rate,
  count(*) FILTER (WHERE risk_category = 'high_risk') AS high_risk_count
FROM (SELECT *, CASE WHEN loan_amount <= 100000 THEN 'small' WHEN loan_amount <= 500000 THEN 'medium' ELSE 'large' END AS loan_category, CASE WHEN credit_score >= 750 THEN 'low_risk' WHEN credit_score >= 650 THEN 'medium_risk' WHEN credit_score >= 550 THEN 'high_risk' ELSE 'very_high_risk' END AS risk_category, CAST(date_diff('day', sanctioned_date, $AS_OF) AS INTEGER) AS days_since_sanction
FROM loans)
GROUP BY 1, 2))) GROUP BY loan_type)
SELECT coalesce(s.loan_type, t.loan_type) AS loan_type, summary_count::BIGINT AS summary_count, trends_count::BIGINT AS trends_count,
  summary_amount, trends_amount,
  coalesce(summary_count = trends_count, false) AND ((summary_amount IS NULL AND trends_amount IS NULL)
    OR coalesce(abs(summary_amount - trends_amount) <= greatest(abs(summary_amount), abs(trends_amount)) * 1e-9, false)) AS agrees
FROM s FULL OUTER JOIN t ON s.loan_type IS NOT DISTINCT FROM t.loan_type
