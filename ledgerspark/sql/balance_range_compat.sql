-- uses: stored_tables turnover_prelude balances_prelude
-- alias: b_turnover=t_turnover_compat
SELECT on_date, account_rk, balance_out, balance_out_rub FROM b_balances
