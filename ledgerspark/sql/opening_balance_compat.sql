-- uses: stored_tables
SELECT DATE '2017-12-31' AS on_date, s.account_rk, s.balance_out,
       CAST(s.balance_out * coalesce(r.reduced_cource, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS balance_out_rub
FROM (SELECT *, row_number() OVER () AS rid FROM s_snapshot) s
LEFT JOIN s_rates r ON r.currency_rk = s.currency_rk AND DATE '2017-12-31' BETWEEN r.data_actual_date AND r.data_actual_end_date
QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY r.data_actual_date DESC NULLS LAST) = 1
