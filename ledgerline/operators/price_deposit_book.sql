SELECT deposit_id, i AS interest_earned, round_even((principal_amount + i) * 100, 0) / 100 AS maturity_amount, CASE WHEN premature_withdrawal THEN round_even((i * 0.5) * 100, 0) / 100 ELSE 0.0 END AS penalty_amount
FROM (SELECT deposit_id, principal_amount, premature_withdrawal, round_even((principal_amount * interest_rate * tenure_months / 1200) * 100, 0) / 100 AS i FROM deposits)
