-- uses: stored_tables
days AS (
  SELECT account_rk, CAST(d AS DATE) AS day, account_number, char_type, currency_rk, currency_code
  FROM s_accounts, generate_series(data_actual_date, data_actual_end_date, INTERVAL 1 DAY) g(d)
  QUALIFY row_number() OVER (PARTITION BY account_rk, d ORDER BY data_actual_date DESC) = 1),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY account_rk, account_number, char_type, currency_rk, currency_code ORDER BY day) AS INTEGER) AS run
  FROM days)
SELECT account_rk, min(day) AS data_actual_date, max(day) AS data_actual_end_date, account_number, char_type, currency_rk, currency_code
FROM runs GROUP BY account_rk, account_number, char_type, currency_rk, currency_code, run
