SELECT deposit_id, round_even((principal_amount * interest_rate * tenure_months / 1200) * 100, 0) / 100 AS interest_earned
FROM deposits
