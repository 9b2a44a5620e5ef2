-- Detail tables as the loads store them, from the raw extracts. Doubles become decimals through
-- their shortest decimal text, then round half-up to 8 places.
s_postings AS (
  SELECT oper_date, credit_account_rk, debet_account_rk,
         CAST(CAST(credit_amount AS VARCHAR) AS DECIMAL(23,8)) AS credit_amount,
         CAST(CAST(debet_amount AS VARCHAR) AS DECIMAL(23,8)) AS debet_amount
  FROM ft_posting_f),
s_snapshot AS (
  SELECT on_date, account_rk, currency_rk, CAST(CAST(balance_out AS VARCHAR) AS DECIMAL(23,8)) AS balance_out
  FROM ft_balance_f
  QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY line_no DESC) = 1),
s_accounts AS (
  SELECT data_actual_date, data_actual_end_date, account_rk, account_number, char_type, currency_rk, currency_code
  FROM (SELECT * FROM md_account_d
        QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY line_no DESC) = 1) last_line
  WHERE data_actual_date IS NOT NULL AND data_actual_end_date IS NOT NULL AND account_rk IS NOT NULL
    AND account_number IS NOT NULL AND char_type IS NOT NULL AND currency_rk IS NOT NULL
    AND currency_code IS NOT NULL
    AND length(account_number) <= 20 AND length(char_type) <= 1 AND length(currency_code) <= 3),
s_currencies AS (
  SELECT currency_rk, data_actual_date, data_actual_end_date,
         coalesce(CAST(TRY_CAST(cc AS INTEGER) AS VARCHAR), cc) AS currency_code, ic AS code_iso_char
  FROM (SELECT *,
               coalesce(CASE WHEN currency_code = '˜' THEN 'NoV' ELSE currency_code END, '-1') AS cc,
               coalesce(CASE WHEN code_iso_char = '˜' THEN 'NoV' ELSE code_iso_char END, 'NoV') AS ic
        FROM md_currency_d
        QUALIFY row_number() OVER (PARTITION BY currency_rk, data_actual_date ORDER BY line_no DESC) = 1) c),
s_rates AS (
  SELECT data_actual_date, data_actual_end_date, currency_rk,
         CAST(CAST(reduced_cource AS VARCHAR) AS DECIMAL(14,8)) AS reduced_cource, code_iso_num
  FROM (SELECT data_actual_date, data_actual_end_date, currency_rk, reduced_cource, code_iso_num,
               min(line_no) AS line_no
        FROM md_exchange_rate_d GROUP BY ALL) first_copy
  QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY line_no DESC) = 1),
s_directory AS (
  SELECT chapter, chapter_name, section_number, section_name, subsection_name, ledger1_account,
         ledger1_account_name, ledger_account, ledger_account_name, characteristic, start_date, end_date
  FROM md_ledger_account_s
  QUALIFY row_number() OVER (PARTITION BY ledger_account, start_date ORDER BY line_no DESC) = 1)
