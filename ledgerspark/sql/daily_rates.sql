-- uses: stored_tables
days AS (SELECT CAST(d AS DATE) AS on_date FROM generate_series(DATE '2018-01-01', DATE '2018-03-31', INTERVAL 1 DAY) g(d)),
cur AS (SELECT DISTINCT currency_rk FROM s_currencies)
SELECT days.on_date, cur.currency_rk, r.reduced_cource AS rate
FROM days CROSS JOIN cur
LEFT JOIN s_rates r ON r.currency_rk = cur.currency_rk AND days.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
QUALIFY row_number() OVER (PARTITION BY days.on_date, cur.currency_rk ORDER BY r.data_actual_date DESC NULLS LAST) = 1
