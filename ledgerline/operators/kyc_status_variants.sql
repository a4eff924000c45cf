SELECT kyc_status, count(*) AS row_count,
  coalesce(kyc_status IN ('verified', 'pending', 'rejected'), false) AS passes,
  lower(trim(kyc_status)) AS plain_status,
  coalesce(lower(trim(kyc_status)) IN ('verified', 'pending', 'rejected'), false) AS plain_passes
FROM bank_customers GROUP BY kyc_status
