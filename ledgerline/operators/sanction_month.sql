SELECT loan_id, sanctioned_date, strftime(sanctioned_date, '%Y-%m') AS sanction_year_month
FROM loans
