-- uses: stored_tables
named AS (
  SELECT credit_account_rk AS account_rk, 1 AS p FROM s_postings
  UNION ALL SELECT debet_account_rk, 1 FROM s_postings WHERE debet_account_rk <> credit_account_rk),
ids AS (SELECT account_rk FROM named UNION SELECT account_rk FROM ft_balance_f)
SELECT i.account_rk,
       (SELECT count(*) FROM named n WHERE n.account_rk = i.account_rk) AS postings,
       i.account_rk IN (SELECT account_rk FROM ft_balance_f) AS in_snapshot
FROM ids i WHERE i.account_rk NOT IN (SELECT account_rk FROM s_accounts)
