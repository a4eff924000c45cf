SELECT *, CASE WHEN sum(total_sanctioned) OVER () <> 0 THEN total_sanctioned / sum(total_sanctioned) OVER () * 100 END AS portfolio_share_pct
FROM (SELECT loan_type, sum(loan_amount) AS total_sanctioned FROM loans GROUP BY loan_type)
