-- uses: stored_tables turnover_prelude balances_prelude
-- alias: b_turnover=t_turnover_compat
c_period AS (SELECT DATE '2018-01-01' AS f, DATE '2018-01-31' AS t),
c_cov AS (
  SELECT a.account_rk, left(a.account_number, 5) AS ledger, a.currency_code IN ('810', '643') AS local
  FROM s_accounts a, c_period p WHERE a.data_actual_date <= p.f AND a.data_actual_end_date >= p.t),
c_bin AS (SELECT b.account_rk, b.balance_out_rub AS v FROM b_all_balances b WHERE b.on_date = DATE '2017-12-31'),
c_bout AS (SELECT b.account_rk, b.balance_out_rub AS v FROM b_all_balances b WHERE b.on_date = DATE '2018-01-31'),
c_turn AS (
  SELECT account_rk, sum(debet_amount_rub) AS deb, sum(credit_amount_rub) AS cre
  FROM b_turnover WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31' GROUP BY account_rk),
c_keep AS (
  SELECT c.ledger FROM c_cov c
  WHERE EXISTS (SELECT 1 FROM b_turnover t WHERE t.account_rk = c.account_rk AND t.on_date >= DATE '2018-01-01'
                  AND t.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31')
     OR NOT EXISTS (SELECT 1 FROM b_turnover t WHERE t.account_rk = c.account_rk AND t.on_date >= DATE '2018-01-01')
  GROUP BY c.ledger),
c_lines AS (
  SELECT c.ledger,
    coalesce(sum(i.v) FILTER (WHERE c.local), 0) AS bir, coalesce(sum(i.v) FILTER (WHERE NOT c.local), 0) AS biv,
    coalesce(sum(u.deb) FILTER (WHERE c.local), 0) AS tdr, coalesce(sum(u.deb) FILTER (WHERE NOT c.local), 0) AS tdv,
    coalesce(sum(u.cre) FILTER (WHERE c.local), 0) AS tcr, coalesce(sum(u.cre) FILTER (WHERE NOT c.local), 0) AS tcv,
    coalesce(sum(o.v) FILTER (WHERE c.local), 0) AS bor, coalesce(sum(o.v) FILTER (WHERE NOT c.local), 0) AS bov
  FROM c_cov c LEFT JOIN c_bin i USING (account_rk) LEFT JOIN c_bout o USING (account_rk) LEFT JOIN c_turn u USING (account_rk)
  WHERE c.ledger IN (SELECT ledger FROM c_keep)
  GROUP BY c.ledger)
SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date, d.chapter, x.ledger AS ledger_account, d.characteristic,
  CAST(bir AS DECIMAL(23,8)) AS balance_in_rub, CAST(biv AS DECIMAL(23,8)) AS balance_in_val, CAST(bir + biv AS DECIMAL(23,8)) AS balance_in_total,
  CAST(tdr AS DECIMAL(23,8)) AS turn_deb_rub, CAST(tdv AS DECIMAL(23,8)) AS turn_deb_val, CAST(tdr + tdv AS DECIMAL(23,8)) AS turn_deb_total,
  CAST(tcr AS DECIMAL(23,8)) AS turn_cre_rub, CAST(tcv AS DECIMAL(23,8)) AS turn_cre_val, CAST(tcr + tcv AS DECIMAL(23,8)) AS turn_cre_total,
  CAST(bor AS DECIMAL(23,8)) AS balance_out_rub, CAST(bov AS DECIMAL(23,8)) AS balance_out_val, CAST(bor + bov AS DECIMAL(23,8)) AS balance_out_total
FROM c_lines x JOIN s_directory d ON CAST(d.ledger_account AS VARCHAR) = x.ledger AND length(CAST(d.ledger_account AS VARCHAR)) = 5
