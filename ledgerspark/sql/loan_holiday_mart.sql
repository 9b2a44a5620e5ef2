-- uses:
mart AS (
  SELECT d.deal_rk, h.effective_from_date, h.effective_to_date, d.agreement_rk, d.account_rk, d.client_rk,
         d.department_rk, d.product_rk, p.product_name, d.deal_type_cd, d.deal_start_date, d.deal_name,
         d.deal_num AS deal_number, d.deal_sum, h.loan_holiday_type_cd, h.loan_holiday_start_date,
         h.loan_holiday_finish_date, h.loan_holiday_fact_finish_date, h.loan_holiday_finish_flg,
         h.loan_holiday_last_possible_date
  FROM deal_info d
  LEFT JOIN loan_holiday h ON h.deal_rk = d.deal_rk AND h.effective_from_date = d.effective_from_date
  LEFT JOIN product p ON p.product_rk = d.product_rk AND p.effective_from_date = d.effective_from_date)
SELECT * FROM mart
