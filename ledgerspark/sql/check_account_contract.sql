-- uses:
kept AS (SELECT * FROM md_account_d
         QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY line_no DESC) = 1)
SELECT line_no, account_rk, 'null' AS rule FROM md_account_d
WHERE data_actual_date IS NULL OR data_actual_end_date IS NULL OR account_rk IS NULL OR account_number IS NULL
   OR char_type IS NULL OR currency_rk IS NULL OR currency_code IS NULL
UNION ALL
SELECT line_no, account_rk, 'length' FROM md_account_d
WHERE length(account_number) > 20 OR length(char_type) > 1 OR length(currency_code) > 3
UNION ALL
SELECT b.line_no, b.account_rk, 'overlap'
FROM kept a JOIN kept b ON a.account_rk = b.account_rk AND a.data_actual_date < b.data_actual_date
WHERE b.data_actual_date <= a.data_actual_end_date AND a.data_actual_date <= a.data_actual_end_date
  AND b.data_actual_date <= b.data_actual_end_date
