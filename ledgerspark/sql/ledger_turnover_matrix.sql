-- uses: stored_tables
sides AS (
  SELECT k.on_date, k.account_rk, left(a.account_number, 5) AS ledger, a.currency_rk
  FROM (SELECT oper_date AS on_date, debet_account_rk AS account_rk FROM s_postings
        UNION SELECT oper_date, credit_account_rk FROM s_postings) k
  LEFT JOIN s_accounts a USING (account_rk)
  QUALIFY row_number() OVER (PARTITION BY k.on_date, k.account_rk
    ORDER BY coalesce(k.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date, false) DESC, a.data_actual_date DESC NULLS LAST) = 1),
valued AS (
  SELECT s.on_date, s.account_rk, s.ledger, coalesce(r.reduced_cource, CAST(1 AS DECIMAL(14,8))) AS rate
  FROM sides s LEFT JOIN s_rates r ON r.currency_rk = s.currency_rk AND s.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
  QUALIFY row_number() OVER (PARTITION BY s.on_date, s.account_rk ORDER BY r.data_actual_date DESC NULLS LAST) = 1)
SELECT CAST(date_trunc('month', p.oper_date) AS DATE) AS month, d.ledger AS debet_ledger, c.ledger AS credit_ledger, count(*) AS postings,
       CAST(coalesce(sum(CAST(p.debet_amount * d.rate AS DECIMAL(23,8))), 0) AS DECIMAL(23,8)) AS debet_rub,
       CAST(coalesce(sum(CAST(p.credit_amount * c.rate AS DECIMAL(23,8))), 0) AS DECIMAL(23,8)) AS credit_rub
FROM s_postings p
JOIN valued d ON d.on_date = p.oper_date AND d.account_rk = p.debet_account_rk
JOIN valued c ON c.on_date = p.oper_date AND c.account_rk = p.credit_account_rk
GROUP BY ALL
