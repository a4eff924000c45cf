SELECT *,
  CASE WHEN sum(active_portfolio_value) OVER () <> 0
       THEN active_portfolio_value / sum(active_portfolio_value) OVER () * 100 END AS active_share_pct
FROM (
  SELECT collateral_type,
    CASE WHEN credit_score >= 750 THEN 'low_risk' WHEN credit_score >= 650 THEN 'medium_risk'
         WHEN credit_score >= 550 THEN 'high_risk' ELSE 'very_high_risk' END AS risk_category,
    count(loan_id) AS loan_count,
    sum(loan_amount) AS total_sanctioned,
    sum(CASE WHEN loan_status = 'active' THEN loan_amount ELSE 0 END) AS active_portfolio_value,
    count(*) FILTER (WHERE loan_status = 'defaulted') AS default_count
  FROM loans GROUP BY 1, 2)
