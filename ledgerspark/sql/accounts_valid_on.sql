-- uses: stored_tables
SELECT account_rk, data_actual_date, char_type, currency_rk
FROM s_accounts WHERE DATE '2018-02-15' BETWEEN data_actual_date AND data_actual_end_date
