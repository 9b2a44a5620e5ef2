-- uses:
SELECT h.deal_rk, h.effective_from_date, h.loan_holiday_start_date, h.loan_holiday_type_cd,
       h.deal_rk IN (SELECT deal_rk FROM deal_info) AS known_deal
FROM loan_holiday h
WHERE NOT EXISTS (SELECT 1 FROM deal_info d WHERE d.deal_rk = h.deal_rk AND d.effective_from_date = h.effective_from_date)
