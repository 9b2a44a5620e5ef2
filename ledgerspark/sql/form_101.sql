-- uses: stored_tables turnover_prelude balances_prelude form_101_prelude
-- alias: b_turnover=t_turnover
-- period: 2018-01-01 2018-01-31
SELECT * FROM f_report
