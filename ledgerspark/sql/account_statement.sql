-- uses: stored_tables turnover_prelude balances_prelude
-- alias: b_turnover=t_turnover
SELECT b.on_date, b.account_rk, p.balance_out AS opening,
       coalesce(t.debet_amount, CAST(0 AS DECIMAL(23,8))) AS debet_amount,
       coalesce(t.credit_amount, CAST(0 AS DECIMAL(23,8))) AS credit_amount,
       b.balance_out AS closing
FROM b_balances b
LEFT JOIN b_all_balances p ON p.account_rk = b.account_rk AND p.on_date = b.on_date - 1
LEFT JOIN t_turnover t ON t.account_rk = b.account_rk AND t.on_date = b.on_date
