SELECT deposit_id, principal_amount * interest_rate / 100 AS annual_interest_earned
FROM deposits
