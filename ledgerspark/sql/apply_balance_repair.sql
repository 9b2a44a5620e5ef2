-- uses:
SELECT account_rk, effective_date,
       coalesce(lag(account_out_sum) OVER w, account_in_sum) AS account_in_sum, account_out_sum
FROM account_balance
WINDOW w AS (PARTITION BY account_rk ORDER BY effective_date ASC NULLS LAST, account_in_sum ASC NULLS LAST,
             account_out_sum ASC NULLS LAST)
