SELECT loan_id, round_even((emi_amount * tenure_months) * 100, 0) / 100 AS total_payable
FROM loans
