-- uses: stored_tables turnover_prelude
days AS (SELECT CAST(d AS DATE) AS on_date FROM generate_series(DATE '2017-12-31', DATE '2018-04-30', INTERVAL 1 DAY) g(d)),
computed AS (
  SELECT 'account_turnover' AS mart, on_date, account_rk FROM t_turnover
  UNION ALL SELECT 'account_balance', on_date, account_rk FROM s_snapshot WHERE on_date = DATE '2017-12-31'
  UNION ALL SELECT * FROM (
    SELECT 'account_balance', d.on_date, a.account_rk FROM days d JOIN s_accounts a ON d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    WHERE d.on_date > DATE '2017-12-31'
    QUALIFY row_number() OVER (PARTITION BY d.on_date, a.account_rk ORDER BY a.data_actual_date DESC) = 1 AND a.char_type IN ('А', 'П')) v)
SELECT m.mart, d.on_date, count(c.account_rk) AS row_count
FROM days d CROSS JOIN (VALUES ('account_turnover'), ('account_balance')) m(mart)
LEFT JOIN computed c ON c.mart = m.mart AND c.on_date = d.on_date
WHERE m.mart = 'account_balance' OR d.on_date > DATE '2017-12-31'
GROUP BY ALL
