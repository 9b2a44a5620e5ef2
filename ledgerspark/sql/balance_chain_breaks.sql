-- uses:
ordered AS (
  SELECT account_rk, effective_date, account_in_sum,
         lag(effective_date) OVER w AS prev_effective_date, lag(account_out_sum) OVER w AS prev_out_sum,
         row_number() OVER w AS n
  FROM account_balance
  WINDOW w AS (PARTITION BY account_rk ORDER BY effective_date ASC NULLS LAST, account_in_sum ASC NULLS LAST,
               account_out_sum ASC NULLS LAST))
SELECT account_rk, effective_date, prev_effective_date, prev_out_sum, account_in_sum
FROM ordered WHERE n > 1 AND prev_out_sum IS DISTINCT FROM account_in_sum
