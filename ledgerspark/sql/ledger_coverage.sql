-- uses: stored_tables turnover_prelude balances_prelude form_101_prelude
-- alias: b_turnover=t_turnover
-- period: 2018-01-01 2018-01-31
SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date,
       (SELECT count(*) FROM f_report) AS report_rows,
       (SELECT count(DISTINCT left(account_number, 5)) FROM s_accounts) AS used_prefixes,
       (SELECT count(DISTINCT ledger_account) FROM s_directory) AS directory_ledgers
