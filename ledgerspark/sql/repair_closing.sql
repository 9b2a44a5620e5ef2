-- uses:
SELECT account_rk, effective_date, account_in_sum,
       coalesce(lead(account_in_sum) OVER w, account_out_sum) AS account_out_sum
FROM account_balance
WINDOW w AS (PARTITION BY account_rk ORDER BY effective_date ASC NULLS LAST, account_in_sum ASC NULLS LAST,
             account_out_sum ASC NULLS LAST)
