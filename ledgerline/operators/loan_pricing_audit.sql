WITH p AS (SELECT *, CASE WHEN tenure_months <= 0 THEN NULL WHEN interest_rate = 0 OR pow(1 + interest_rate / 1200, tenure_months) = 1 THEN round_even((loan_amount / tenure_months) * 100, 0) / 100 ELSE round_even((loan_amount * (interest_rate / 1200) * pow(1 + interest_rate / 1200, tenure_months) / (pow(1 + interest_rate / 1200, tenure_months) - 1)) * 100, 0) / 100 END AS e_emi, round_even((loan_amount * 0.01) * 100, 0) / 100 AS e_fee FROM loans),
x AS (SELECT loan_id, 'emi_amount' AS column_name, CAST(emi_amount AS DOUBLE) AS stored_value, e_emi AS expected_value FROM p
UNION ALL
SELECT loan_id, 'processing_fee' AS column_name, CAST(processing_fee AS DOUBLE) AS stored_value, e_fee AS expected_value FROM p
UNION ALL
SELECT loan_id, 'gst_amount' AS column_name, CAST(gst_amount AS DOUBLE) AS stored_value, round_even((e_fee * 0.18) * 100, 0) / 100 AS expected_value FROM p
UNION ALL
SELECT loan_id, 'total_payable' AS column_name, CAST(total_payable AS DOUBLE) AS stored_value, round_even((e_emi * tenure_months) * 100, 0) / 100 AS expected_value FROM p)
SELECT * FROM x
WHERE (stored_value IS NULL) <> (expected_value IS NULL) OR abs(stored_value - expected_value) > 0.005
