-- Daily turnover: sums per account and day, the version and the rate applied.
t_legs AS (
  SELECT oper_date AS on_date, debet_account_rk AS account_rk, debet_amount AS deb,
         CAST(NULL AS DECIMAL(23,8)) AS cre FROM s_postings
  UNION ALL
  SELECT oper_date, credit_account_rk, NULL, credit_amount FROM s_postings),
t_sums AS (
  SELECT on_date, account_rk,
         CAST(coalesce(sum(cre), 0) AS DECIMAL(23,8)) AS credit_amount,
         CAST(coalesce(sum(deb), 0) AS DECIMAL(23,8)) AS debet_amount
  FROM t_legs GROUP BY on_date, account_rk),
t_version AS (
  SELECT s.on_date, s.account_rk, s.credit_amount, s.debet_amount, a.currency_rk, a.currency_code
  FROM t_sums s LEFT JOIN s_accounts a ON a.account_rk = s.account_rk
  QUALIFY row_number() OVER (
    PARTITION BY s.on_date, s.account_rk
    ORDER BY coalesce(s.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date, false) DESC,
             a.data_actual_date DESC NULLS LAST) = 1),
t_rated AS (
  SELECT v.*, r.reduced_cource AS rate, r.currency_rk IS NOT NULL AS rate_found
  FROM t_version v LEFT JOIN s_rates r
    ON r.currency_rk = v.currency_rk AND v.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
  QUALIFY row_number() OVER (PARTITION BY v.on_date, v.account_rk ORDER BY r.data_actual_date DESC NULLS LAST) = 1),
t_turnover AS (
  SELECT on_date, account_rk,
         credit_amount, CAST(credit_amount * coalesce(rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS credit_amount_rub,
         debet_amount, CAST(debet_amount * coalesce(rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS debet_amount_rub
  FROM t_rated),
t_turnover_compat AS (
  SELECT s.on_date, s.account_rk,
         s.credit_amount, CAST(s.credit_amount * coalesce(r.reduced_cource, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS credit_amount_rub,
         s.debet_amount, CAST(s.debet_amount * coalesce(r.reduced_cource, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS debet_amount_rub
  FROM t_sums s
  LEFT JOIN s_accounts a ON a.account_rk = s.account_rk
  LEFT JOIN s_rates r ON r.currency_rk = a.currency_rk AND s.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date)
