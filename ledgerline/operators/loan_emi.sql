SELECT loan_id, CASE WHEN tenure_months <= 0 THEN NULL WHEN interest_rate = 0 OR pow(1 + interest_rate / 1200, tenure_months) = 1 THEN round_even((loan_amount / tenure_months) * 100, 0) / 100 ELSE round_even((loan_amount * (interest_rate / 1200) * pow(1 + interest_rate / 1200, tenure_months) / (pow(1 + interest_rate / 1200, tenure_months) - 1)) * 100, 0) / 100 END AS emi_amount
FROM loans
