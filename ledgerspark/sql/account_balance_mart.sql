-- uses:
mart AS (
  SELECT a.account_rk, coalesce(d.currency_name, '-1') AS currency_name, a.department_rk, b.effective_date,
         b.account_in_sum, b.account_out_sum
  FROM rd_account a
  LEFT JOIN account_balance b ON b.account_rk = a.account_rk
  LEFT JOIN dict_currency d ON d.currency_cd = a.currency_cd)
SELECT * FROM mart
