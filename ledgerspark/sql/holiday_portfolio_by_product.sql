-- uses:
mart AS (
  SELECT d.deal_rk, d.product_rk, h.loan_holiday_type_cd, h.loan_holiday_start_date, h.loan_holiday_finish_flg
  FROM deal_info d
  LEFT JOIN loan_holiday h ON h.deal_rk = d.deal_rk AND h.effective_from_date = d.effective_from_date
  LEFT JOIN product p ON p.product_rk = d.product_rk AND p.effective_from_date = d.effective_from_date)
SELECT product_rk, loan_holiday_type_cd, CAST(date_trunc('month', loan_holiday_start_date) AS DATE) AS month,
       count(*) AS holidays, count(DISTINCT deal_rk) AS deals, count(*) FILTER (WHERE loan_holiday_finish_flg) AS early
FROM mart WHERE loan_holiday_start_date IS NOT NULL GROUP BY ALL
