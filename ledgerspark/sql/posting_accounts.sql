-- uses: stored_tables
SELECT oper_date AS on_date, credit_account_rk AS account_rk FROM s_postings
UNION
SELECT oper_date, debet_account_rk FROM s_postings
