-- uses: stored_tables turnover_prelude balances_prelude
-- alias: b_turnover=t_turnover
marked AS (
  SELECT *, coalesce(lag(balance_out < 0 AND balance_out IS NOT NULL) OVER w AND lag(on_date) OVER w = on_date - 1, false) AS goes_on
  FROM b_balances WINDOW w AS (PARTITION BY account_rk ORDER BY on_date)),
runs AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY account_rk ORDER BY on_date) AS run FROM marked WHERE balance_out < 0)
SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date, count(*) AS days, min(balance_out) AS lowest_balance,
       first(on_date ORDER BY balance_out, on_date) AS lowest_date
FROM runs GROUP BY account_rk, run
