SELECT deposit_id, CASE WHEN premature_withdrawal THEN round_even((interest_earned * 0.5) * 100, 0) / 100 ELSE 0.0 END AS penalty_amount
FROM deposits
