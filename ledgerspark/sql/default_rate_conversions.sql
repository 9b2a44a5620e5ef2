-- uses: stored_tables turnover_prelude
SELECT on_date, account_rk, currency_rk,
       CASE WHEN currency_rk IS NULL THEN 'no_account' WHEN NOT rate_found THEN 'no_rate' ELSE 'null_rate' END AS reason
FROM t_rated
WHERE currency_rk IS NULL OR (currency_code NOT IN ('810', '643') AND (NOT rate_found OR rate IS NULL))
