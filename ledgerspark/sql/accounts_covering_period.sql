-- uses: stored_tables
SELECT account_rk, data_actual_date, left(account_number, 5) AS ledger, currency_code IN ('810', '643') AS local
FROM s_accounts WHERE data_actual_date <= DATE '2018-01-01' AND data_actual_end_date >= DATE '2018-01-31'
