-- Balances rolled forward one day at a time from the 2017-12-31 snapshot, with a
-- recursive query whose state is the map account -> (balance, rouble balance).
b_seed AS (
  SELECT s.account_rk, s.balance_out,
         CAST(s.balance_out * coalesce(r.reduced_cource, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS balance_out_rub
  FROM s_snapshot s LEFT JOIN s_rates r
    ON r.currency_rk = s.currency_rk AND DATE '2017-12-31' BETWEEN r.data_actual_date AND r.data_actual_end_date
  WHERE s.on_date = DATE '2017-12-31'
  QUALIFY row_number() OVER (PARTITION BY s.account_rk ORDER BY r.data_actual_date DESC NULLS LAST) = 1),
b_days AS (
  SELECT CAST(d AS DATE) AS on_date
  FROM generate_series(DATE '2018-01-01', (SELECT max(oper_date) FROM s_postings), INTERVAL 1 DAY) g(d)),
b_day_versions AS (
  SELECT dd.on_date, a.account_rk, a.char_type
  FROM b_days dd JOIN s_accounts a ON dd.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
  QUALIFY row_number() OVER (PARTITION BY dd.on_date, a.account_rk ORDER BY a.data_actual_date DESC) = 1),
b_moves AS (
  SELECT v.on_date, v.account_rk, CASE v.char_type WHEN 'А' THEN 1 ELSE -1 END AS s,
         coalesce(t.deb, 0) - coalesce(t.cre, 0) AS net, coalesce(t.deb_rub, 0) - coalesce(t.cre_rub, 0) AS net_rub
  FROM b_day_versions v
  LEFT JOIN (SELECT on_date, account_rk, sum(debet_amount) AS deb, sum(credit_amount) AS cre,
                    sum(debet_amount_rub) AS deb_rub, sum(credit_amount_rub) AS cre_rub
             FROM b_turnover GROUP BY on_date, account_rk) t
    ON t.on_date = v.on_date AND t.account_rk = v.account_rk
  WHERE v.char_type IN ('А', 'П')),
b_roll(on_date, bal) AS (
  SELECT DATE '2017-12-31',
         (SELECT map_from_entries(list(struct_pack(k := account_rk, v := struct_pack(b := balance_out, r := balance_out_rub))))
          FROM b_seed)
  UNION ALL
  SELECT CAST(b_roll.on_date + 1 AS DATE),
         (SELECT map_from_entries(list(struct_pack(k := m.account_rk, v := struct_pack(
                   b := CAST(coalesce(b_roll.bal[m.account_rk].b, 0) + m.s * m.net AS DECIMAL(23,8)),
                   r := CAST(coalesce(b_roll.bal[m.account_rk].r, 0) + m.s * m.net_rub AS DECIMAL(23,8))))))
          FROM b_moves m WHERE m.on_date = b_roll.on_date + 1)
  FROM b_roll WHERE b_roll.on_date < (SELECT max(on_date) FROM b_days)),
b_balances AS (
  SELECT on_date, e.key AS account_rk, e.value.b AS balance_out, e.value.r AS balance_out_rub
  FROM (SELECT on_date, unnest(map_entries(bal)) AS e FROM b_roll WHERE on_date >= DATE '2018-01-01' AND bal IS NOT NULL) x),
b_all_balances AS (
  SELECT DATE '2017-12-31' AS on_date, account_rk, balance_out, balance_out_rub FROM b_seed
  UNION ALL SELECT * FROM b_balances)
