-- uses: stored_tables turnover_prelude balances_prelude
-- alias: b_turnover=t_turnover
SELECT DATE '2017-12-31' AS on_date, account_rk, balance_out, balance_out_rub FROM b_seed
