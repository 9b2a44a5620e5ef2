-- uses: stored_tables
SELECT 'ft_posting_f' AS table_name, count(*) AS row_count FROM s_postings
UNION ALL SELECT 'ft_balance_f', count(*) FROM s_snapshot
UNION ALL SELECT 'md_account_d', count(*) FROM s_accounts
UNION ALL SELECT 'md_currency_d', count(*) FROM s_currencies
UNION ALL SELECT 'md_exchange_rate_d', count(*) FROM s_rates
UNION ALL SELECT 'md_ledger_account_s', count(*) FROM s_directory
