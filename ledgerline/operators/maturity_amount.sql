SELECT deposit_id, round_even((principal_amount + interest_earned) * 100, 0) / 100 AS maturity_amount
FROM deposits
