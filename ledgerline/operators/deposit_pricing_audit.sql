WITH p AS (SELECT *, round_even((principal_amount * interest_rate * tenure_months / 1200) * 100, 0) / 100 AS e_int FROM deposits),
x AS (SELECT deposit_id, 'interest_earned' AS column_name, CAST(interest_earned AS DOUBLE) AS stored_value, e_int AS expected_value FROM p
UNION ALL
SELECT deposit_id, 'maturity_amount' AS column_name, CAST(maturity_amount AS DOUBLE) AS stored_value, round_even((principal_amount + e_int) * 100, 0) / 100 AS expected_value FROM p
UNION ALL
SELECT deposit_id, 'penalty_amount' AS column_name, CAST(penalty_amount AS DOUBLE) AS stored_value, CASE WHEN premature_withdrawal THEN round_even((e_int * 0.5) * 100, 0) / 100 ELSE 0.0 END AS expected_value FROM p)
SELECT * FROM x
WHERE (stored_value IS NULL) <> (expected_value IS NULL) OR abs(stored_value - expected_value) > 0.005
