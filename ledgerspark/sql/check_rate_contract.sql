-- uses: stored_tables
SELECT currency_rk, data_actual_date, 'null_rate' AS rule FROM s_rates WHERE reduced_cource IS NULL
UNION ALL SELECT currency_rk, data_actual_date, 'open_end' FROM s_rates WHERE data_actual_end_date IS NULL
UNION ALL SELECT currency_rk, data_actual_date, 'inverted' FROM s_rates WHERE data_actual_end_date < data_actual_date
UNION ALL
SELECT DISTINCT b.currency_rk, b.data_actual_date, 'overlap'
FROM s_rates a JOIN s_rates b ON a.currency_rk = b.currency_rk AND a.data_actual_date < b.data_actual_date
WHERE b.data_actual_date <= coalesce(a.data_actual_end_date, DATE '9999-12-31')
  AND a.data_actual_date <= coalesce(a.data_actual_end_date, DATE '9999-12-31')
  AND b.data_actual_date <= coalesce(b.data_actual_end_date, DATE '9999-12-31')
