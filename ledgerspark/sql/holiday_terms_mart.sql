SELECT h.deal_rk, h.effective_from_date, h.loan_holiday_type_cd, h.loan_holiday_start_date,
       d.t.effective_from_date AS deal_from_date, d.t.account_rk AS account_rk, d.t.client_rk AS client_rk, d.t.deal_sum AS deal_sum,
       d.t.product_rk AS product_rk,
       (SELECT first(p.product_name ORDER BY p.effective_from_date DESC, p.product_name NULLS LAST) FROM product p
        WHERE p.product_rk = d.t.product_rk AND p.effective_from_date <= h.effective_from_date) AS product_name
FROM loan_holiday h LEFT JOIN LATERAL (
  SELECT first(v ORDER BY v.effective_from_date DESC, v.deal_sum DESC NULLS LAST, v.product_rk DESC NULLS LAST,
               v.account_rk DESC NULLS LAST, v.client_rk DESC NULLS LAST) AS t
  FROM deal_info v WHERE v.deal_rk = h.deal_rk AND v.effective_from_date <= h.effective_from_date) d ON true
