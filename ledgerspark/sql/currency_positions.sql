-- uses: stored_tables turnover_prelude balances_prelude
-- alias: b_turnover=t_turnover
v AS (
  SELECT dd.on_date, a.account_rk, a.currency_code
  FROM b_days dd JOIN s_accounts a ON dd.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
  QUALIFY row_number() OVER (PARTITION BY dd.on_date, a.account_rk ORDER BY a.data_actual_date DESC) = 1)
SELECT b.on_date, v.currency_code,
       CAST(coalesce(sum(b.balance_out), 0) AS DECIMAL(23,8)) AS balance,
       CAST(coalesce(sum(b.balance_out_rub), 0) AS DECIMAL(23,8)) AS balance_rub,
       count(*) AS accounts
FROM b_balances b JOIN v USING (on_date, account_rk) GROUP BY 1, 2
