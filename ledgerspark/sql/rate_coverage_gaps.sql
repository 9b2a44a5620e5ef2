-- uses: stored_tables
days AS (SELECT CAST(d AS DATE) AS on_date FROM generate_series(DATE '2018-01-01', DATE '2018-03-31', INTERVAL 1 DAY) g(d)),
cur AS (SELECT currency_rk FROM s_currencies GROUP BY currency_rk
        HAVING NOT bool_or(currency_code IN ('810', '643', '-1'))),
missing AS (
  SELECT cur.currency_rk, days.on_date FROM days CROSS JOIN cur
  WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT * FROM s_rates r WHERE r.currency_rk = cur.currency_rk
                     AND days.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
                   ORDER BY r.data_actual_date DESC LIMIT 1) best
    WHERE best.reduced_cource IS NOT NULL)),
runs AS (SELECT currency_rk, on_date, on_date - CAST(row_number() OVER (PARTITION BY currency_rk ORDER BY on_date) AS INTEGER) AS g FROM missing)
SELECT currency_rk, min(on_date) AS gap_start, max(on_date) AS gap_end, CAST(max(on_date) - min(on_date) + 1 AS INTEGER) AS days
FROM runs GROUP BY currency_rk, g
