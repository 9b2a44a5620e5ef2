-- uses: stored_tables turnover_prelude
ranked AS (
  SELECT on_date, account_rk, CAST(debet_amount_rub + credit_amount_rub AS DECIMAL(23,8)) AS turnover_rub,
         row_number() OVER (PARTITION BY on_date ORDER BY debet_amount_rub + credit_amount_rub DESC, account_rk) AS rank
  FROM t_turnover)
SELECT on_date, CAST(rank AS INTEGER) AS rank, account_rk, turnover_rub FROM ranked WHERE rank <= 10
