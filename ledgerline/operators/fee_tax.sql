SELECT loan_id, round_even((processing_fee * 0.18) * 100, 0) / 100 AS gst_amount
FROM loans
