-- uses: stored_tables
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, count(*) AS copies
FROM s_postings GROUP BY ALL HAVING count(*) > 1
