-- uses: stored_tables turnover_prelude balances_prelude form_101_prelude
-- alias: b_turnover=t_turnover
-- period: 2018-01-01 2018-01-31
SELECT strftime(from_date, '%Y-%m-%d') AS from_date, strftime(to_date, '%Y-%m-%d') AS to_date,
       coalesce(chapter, '') AS chapter, ledger_account, coalesce(characteristic, '') AS characteristic,
       CAST(balance_in_rub AS VARCHAR) AS balance_in_rub, CAST(balance_in_val AS VARCHAR) AS balance_in_val,
       CAST(balance_in_total AS VARCHAR) AS balance_in_total, CAST(turn_deb_rub AS VARCHAR) AS turn_deb_rub,
       CAST(turn_deb_val AS VARCHAR) AS turn_deb_val, CAST(turn_deb_total AS VARCHAR) AS turn_deb_total,
       CAST(turn_cre_rub AS VARCHAR) AS turn_cre_rub, CAST(turn_cre_val AS VARCHAR) AS turn_cre_val,
       CAST(turn_cre_total AS VARCHAR) AS turn_cre_total, CAST(balance_out_rub AS VARCHAR) AS balance_out_rub,
       CAST(balance_out_val AS VARCHAR) AS balance_out_val, CAST(balance_out_total AS VARCHAR) AS balance_out_total
FROM f_report
