-- uses: stored_tables turnover_prelude balances_prelude form_101_prelude
-- alias: b_turnover=t_turnover
-- period: 2018-01-01 2018-01-31
places AS (
  SELECT CAST(ledger_account AS VARCHAR) AS ledger_account, section_number, ledger1_account FROM s_directory
  QUALIFY row_number() OVER (PARTITION BY ledger_account
    ORDER BY (start_date <= DATE '2018-01-31' AND (end_date IS NULL OR end_date >= DATE '2018-01-31')) DESC, start_date DESC) = 1),
lines AS (SELECT * FROM f_report JOIN places USING (ledger_account))
SELECT from_date, to_date, 'ledger1' AS level, chapter AS chapter, section_number AS section_number, ledger1_account AS ledger1_account, characteristic, count(*) AS ledgers,
  CAST(sum(balance_in_rub) AS DECIMAL(23,8)) AS balance_in_rub, CAST(sum(balance_in_val) AS DECIMAL(23,8)) AS balance_in_val, CAST(sum(balance_in_total) AS DECIMAL(23,8)) AS balance_in_total, CAST(sum(turn_deb_rub) AS DECIMAL(23,8)) AS turn_deb_rub, CAST(sum(turn_deb_val) AS DECIMAL(23,8)) AS turn_deb_val, CAST(sum(turn_deb_total) AS DECIMAL(23,8)) AS turn_deb_total, CAST(sum(turn_cre_rub) AS DECIMAL(23,8)) AS turn_cre_rub, CAST(sum(turn_cre_val) AS DECIMAL(23,8)) AS turn_cre_val, CAST(sum(turn_cre_total) AS DECIMAL(23,8)) AS turn_cre_total, CAST(sum(balance_out_rub) AS DECIMAL(23,8)) AS balance_out_rub, CAST(sum(balance_out_val) AS DECIMAL(23,8)) AS balance_out_val, CAST(sum(balance_out_total) AS DECIMAL(23,8)) AS balance_out_total
FROM lines GROUP BY from_date, to_date, characteristic, chapter, section_number, ledger1_account
UNION ALL
SELECT from_date, to_date, 'section' AS level, chapter AS chapter, section_number AS section_number, NULL AS ledger1_account, characteristic, count(*) AS ledgers,
  CAST(sum(balance_in_rub) AS DECIMAL(23,8)) AS balance_in_rub, CAST(sum(balance_in_val) AS DECIMAL(23,8)) AS balance_in_val, CAST(sum(balance_in_total) AS DECIMAL(23,8)) AS balance_in_total, CAST(sum(turn_deb_rub) AS DECIMAL(23,8)) AS turn_deb_rub, CAST(sum(turn_deb_val) AS DECIMAL(23,8)) AS turn_deb_val, CAST(sum(turn_deb_total) AS DECIMAL(23,8)) AS turn_deb_total, CAST(sum(turn_cre_rub) AS DECIMAL(23,8)) AS turn_cre_rub, CAST(sum(turn_cre_val) AS DECIMAL(23,8)) AS turn_cre_val, CAST(sum(turn_cre_total) AS DECIMAL(23,8)) AS turn_cre_total, CAST(sum(balance_out_rub) AS DECIMAL(23,8)) AS balance_out_rub, CAST(sum(balance_out_val) AS DECIMAL(23,8)) AS balance_out_val, CAST(sum(balance_out_total) AS DECIMAL(23,8)) AS balance_out_total
FROM lines GROUP BY from_date, to_date, characteristic, chapter, section_number
UNION ALL
SELECT from_date, to_date, 'chapter' AS level, chapter AS chapter, NULL AS section_number, NULL AS ledger1_account, characteristic, count(*) AS ledgers,
  CAST(sum(balance_in_rub) AS DECIMAL(23,8)) AS balance_in_rub, CAST(sum(balance_in_val) AS DECIMAL(23,8)) AS balance_in_val, CAST(sum(balance_in_total) AS DECIMAL(23,8)) AS balance_in_total, CAST(sum(turn_deb_rub) AS DECIMAL(23,8)) AS turn_deb_rub, CAST(sum(turn_deb_val) AS DECIMAL(23,8)) AS turn_deb_val, CAST(sum(turn_deb_total) AS DECIMAL(23,8)) AS turn_deb_total, CAST(sum(turn_cre_rub) AS DECIMAL(23,8)) AS turn_cre_rub, CAST(sum(turn_cre_val) AS DECIMAL(23,8)) AS turn_cre_val, CAST(sum(turn_cre_total) AS DECIMAL(23,8)) AS turn_cre_total, CAST(sum(balance_out_rub) AS DECIMAL(23,8)) AS balance_out_rub, CAST(sum(balance_out_val) AS DECIMAL(23,8)) AS balance_out_val, CAST(sum(balance_out_total) AS DECIMAL(23,8)) AS balance_out_total
FROM lines GROUP BY from_date, to_date, characteristic, chapter
UNION ALL
SELECT from_date, to_date, 'report' AS level, NULL AS chapter, NULL AS section_number, NULL AS ledger1_account, characteristic, count(*) AS ledgers,
  CAST(sum(balance_in_rub) AS DECIMAL(23,8)) AS balance_in_rub, CAST(sum(balance_in_val) AS DECIMAL(23,8)) AS balance_in_val, CAST(sum(balance_in_total) AS DECIMAL(23,8)) AS balance_in_total, CAST(sum(turn_deb_rub) AS DECIMAL(23,8)) AS turn_deb_rub, CAST(sum(turn_deb_val) AS DECIMAL(23,8)) AS turn_deb_val, CAST(sum(turn_deb_total) AS DECIMAL(23,8)) AS turn_deb_total, CAST(sum(turn_cre_rub) AS DECIMAL(23,8)) AS turn_cre_rub, CAST(sum(turn_cre_val) AS DECIMAL(23,8)) AS turn_cre_val, CAST(sum(turn_cre_total) AS DECIMAL(23,8)) AS turn_cre_total, CAST(sum(balance_out_rub) AS DECIMAL(23,8)) AS balance_out_rub, CAST(sum(balance_out_val) AS DECIMAL(23,8)) AS balance_out_val, CAST(sum(balance_out_total) AS DECIMAL(23,8)) AS balance_out_total
FROM lines GROUP BY from_date, to_date, characteristic
