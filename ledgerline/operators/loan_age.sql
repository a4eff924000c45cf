SELECT loan_id, sanctioned_date, CAST(date_diff('day', sanctioned_date, $AS_OF) AS INTEGER) AS days_since_sanction
FROM loans
