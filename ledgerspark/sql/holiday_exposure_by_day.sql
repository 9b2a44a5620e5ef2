paused AS (
  SELECT DISTINCT CAST(d AS DATE) AS on_date, deal_rk
  FROM loan_holiday, generate_series(DATE '2020-03-01', DATE '2023-12-31', INTERVAL 1 DAY) g(d)
  WHERE d BETWEEN loan_holiday_start_date AND coalesce(loan_holiday_fact_finish_date, loan_holiday_finish_date)),
terms AS (
  SELECT deal_rk, product_rk, deal_sum FROM deal_info
  QUALIFY row_number() OVER (PARTITION BY deal_rk ORDER BY effective_from_date DESC, deal_sum DESC NULLS LAST, product_rk DESC NULLS LAST) = 1)
SELECT on_date, product_rk, count(*) AS deals, CAST(coalesce(sum(deal_sum), 0) AS DECIMAL(33,8)) AS deal_sum
FROM paused LEFT JOIN terms USING (deal_rk) GROUP BY on_date, product_rk
