-- uses: stored_tables
SELECT oper_date, 'D' AS side, debet_account_rk AS account_rk, debet_amount AS amount FROM s_postings
UNION ALL
SELECT oper_date, 'C', credit_account_rk, credit_amount FROM s_postings
