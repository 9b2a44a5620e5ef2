-- uses: stored_tables
SELECT left(account_number, 5) AS prefix, count(DISTINCT account_rk) AS accounts, count(*) AS versions
FROM s_accounts
WHERE left(account_number, 5) NOT IN (SELECT CAST(ledger_account AS VARCHAR) FROM s_directory
                                      WHERE length(CAST(ledger_account AS VARCHAR)) = 5)
GROUP BY 1
