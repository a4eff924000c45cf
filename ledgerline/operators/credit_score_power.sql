WITH input AS (SELECT loan_type, credit_score, loan_status = 'defaulted' AS bad FROM loans WHERE credit_score IS NOT NULL AND loan_status IS NOT NULL),
per_type AS (SELECT loan_type, count(*) FILTER (WHERE bad) AS defaulted_count, count(*) FILTER (WHERE NOT bad) AS sound_count FROM input GROUP BY loan_type),
scores AS (SELECT loan_type, credit_score, count(*) FILTER (WHERE bad) AS b, count(*) FILTER (WHERE NOT bad) AS g FROM input GROUP BY loan_type, credit_score),
pairs AS (
  SELECT x.loan_type, sum(x.b * y.g * CASE WHEN x.credit_score < y.credit_score THEN 1.0 ELSE 0.5 END) AS won
  FROM scores x JOIN scores y ON x.loan_type IS NOT DISTINCT FROM y.loan_type AND x.credit_score <= y.credit_score GROUP BY x.loan_type),
steps AS (
  SELECT x.loan_type, x.credit_score, sum(y.b) AS b, sum(y.g) AS g
  FROM scores x JOIN scores y ON x.loan_type IS NOT DISTINCT FROM y.loan_type AND y.credit_score <= x.credit_score GROUP BY ALL)
SELECT t.loan_type, t.defaulted_count, t.sound_count,
  any_value(p.won) / nullif(t.defaulted_count * t.sound_count, 0) AS auc,
  max(abs(s.b / nullif(t.defaulted_count, 0) - s.g / nullif(t.sound_count, 0))) AS ks
FROM per_type t JOIN pairs p ON p.loan_type IS NOT DISTINCT FROM t.loan_type JOIN steps s ON s.loan_type IS NOT DISTINCT FROM t.loan_type
GROUP BY t.loan_type, t.defaulted_count, t.sound_count
