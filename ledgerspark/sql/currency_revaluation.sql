-- uses: stored_tables turnover_prelude balances_prelude
-- alias: b_turnover=t_turnover
v AS (
  SELECT account_rk, currency_rk, currency_code FROM s_accounts
  WHERE DATE '2018-03-31' BETWEEN data_actual_date AND data_actual_end_date
  QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) = 1),
r AS (
  SELECT currency_rk, reduced_cource AS rate FROM s_rates
  WHERE DATE '2018-03-31' BETWEEN data_actual_date AND data_actual_end_date
  QUALIFY row_number() OVER (PARTITION BY currency_rk ORDER BY data_actual_date DESC) = 1)
SELECT b.account_rk, v.currency_code, b.balance_out, b.balance_out_rub AS book_rub, r.rate,
       CAST(b.balance_out * r.rate AS DECIMAL(23,8)) AS revalued_rub,
       CAST(CAST(b.balance_out * r.rate AS DECIMAL(23,8)) - b.balance_out_rub AS DECIMAL(23,8)) AS difference
FROM b_balances b JOIN v USING (account_rk) LEFT JOIN r USING (currency_rk)
WHERE b.on_date = DATE '2018-03-31' AND v.currency_code NOT IN ('810', '643')
