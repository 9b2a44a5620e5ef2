-- uses: stored_tables turnover_prelude balances_prelude
-- alias: b_turnover=t_turnover
cov AS (
  SELECT account_rk, CASE arg_max(char_type, data_actual_date) WHEN 'А' THEN 1 WHEN 'П' THEN -1 END AS s
  FROM s_accounts WHERE data_actual_date <= DATE '2018-01-01' AND data_actual_end_date >= DATE '2018-01-31'
  GROUP BY account_rk),
chk AS (
  SELECT c.account_rk,
         coalesce((SELECT balance_out FROM b_all_balances b WHERE b.account_rk = c.account_rk AND b.on_date = DATE '2017-12-31'), 0) AS opening,
         c.s * coalesce((SELECT sum(debet_amount) - sum(credit_amount) FROM t_turnover t
                         WHERE t.account_rk = c.account_rk AND t.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'), 0) AS net,
         coalesce((SELECT balance_out FROM b_all_balances b WHERE b.account_rk = c.account_rk AND b.on_date = DATE '2018-01-31'), 0) AS closing
  FROM cov c WHERE c.s IS NOT NULL)
SELECT account_rk, CAST(opening AS DECIMAL(23,8)) AS opening, CAST(net AS DECIMAL(23,8)) AS net,
       CAST(closing AS DECIMAL(23,8)) AS closing
FROM chk WHERE closing <> opening + net
