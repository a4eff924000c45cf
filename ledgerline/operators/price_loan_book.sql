SELECT loan_id, e AS emi_amount, fee AS processing_fee, round_even((fee * 0.18) * 100, 0) / 100 AS gst_amount, round_even((e * tenure_months) * 100, 0) / 100 AS total_payable
FROM (SELECT loan_id, tenure_months, CASE WHEN tenure_months <= 0 THEN NULL WHEN interest_rate = 0 OR pow(1 + interest_rate / 1200, tenure_months) = 1 THEN round_even((loan_amount / tenure_months) * 100, 0) / 100 ELSE round_even((loan_amount * (interest_rate / 1200) * pow(1 + interest_rate / 1200, tenure_months) / (pow(1 + interest_rate / 1200, tenure_months) - 1)) * 100, 0) / 100 END AS e, round_even((loan_amount * 0.01) * 100, 0) / 100 AS fee FROM loans)
