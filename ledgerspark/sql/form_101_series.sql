-- uses: stored_tables turnover_prelude balances_prelude form_101_prelude
-- alias: b_turnover=t_turnover
-- series: 2018-01-01 2018-01-31, 2018-02-01 2018-02-28, 2018-03-01 2018-03-31
SELECT * FROM f_report
