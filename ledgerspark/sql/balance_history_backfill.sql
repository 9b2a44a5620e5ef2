-- uses: stored_tables turnover_prelude balances_prelude
-- alias: b_turnover=t_turnover
later AS (
  SELECT account_rk, currency_rk, CAST(CAST(balance_out AS VARCHAR) AS DECIMAL(23,8)) AS balance_out FROM ft_balance_next_f
  WHERE on_date = DATE '2018-02-28'
  QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY line_no DESC) = 1),
valued AS (
  SELECT l.account_rk, l.balance_out,
         CAST(l.balance_out * coalesce(r.reduced_cource, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS balance_out_rub
  FROM later l LEFT JOIN s_rates r
    ON r.currency_rk = l.currency_rk AND DATE '2018-02-28' BETWEEN r.data_actual_date AND r.data_actual_end_date
  WHERE l.balance_out IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.account_rk ORDER BY r.data_actual_date DESC NULLS LAST) = 1)
-- a day counts when every day from it to the snapshot has a version with a known side
SELECT m.on_date, m.account_rk,
       CAST(any_value(s.balance_out) - coalesce(sum(CAST(k.s * k.net AS DECIMAL(23,8))) FILTER (k.on_date > m.on_date), 0) AS DECIMAL(23,8)) AS balance_out,
       CAST(any_value(s.balance_out_rub) - coalesce(sum(CAST(k.s * k.net_rub AS DECIMAL(23,8))) FILTER (k.on_date > m.on_date), 0) AS DECIMAL(23,8)) AS balance_out_rub
FROM b_moves m JOIN valued s USING (account_rk)
JOIN b_moves k ON k.account_rk = m.account_rk AND k.on_date BETWEEN m.on_date AND DATE '2018-02-28'
WHERE m.on_date <= DATE '2018-01-31'
GROUP BY m.on_date, m.account_rk HAVING count(*) = DATE '2018-02-28' - m.on_date + 1
