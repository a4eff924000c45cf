SELECT l.file_path, f.folder,
  coalesce(regexp_replace(CASE WHEN starts_with(l.line, chr(65279)) THEN substr(l.line, 2) ELSE l.line END, '\r$', '')
    = CASE f.folder WHEN 'customers' THEN 'customer_id,first_name,last_name,email,phone,date_of_birth,address,city,state,country,postal_code,account_type,kyc_status,created_at,updated_at' WHEN 'loans' THEN 'loan_id,customer_id,loan_type,loan_amount,interest_rate,tenure_months,emi_amount,sanctioned_date,maturity_date,loan_status,credit_score,collateral_type,processing_fee,gst_amount,total_payable,created_at' WHEN 'deposits' THEN 'deposit_id,customer_id,deposit_type,principal_amount,interest_rate,tenure_months,maturity_amount,interest_earned,start_date,maturity_date,auto_renewal,premature_withdrawal,penalty_amount,nominee_name,relationship,created_at' END, false) AS header_ok
FROM landing_lines l JOIN landing_files f ON l.file_path = f.file_path
WHERE l.line_number = 1
