SELECT loan_id, round_even((loan_amount * 0.01) * 100, 0) / 100 AS processing_fee
FROM loans
