-- uses: stored_tables turnover_prelude
posted AS (
  SELECT oper_date AS on_date, count(*) AS postings,
         CAST(coalesce(sum(debet_amount), 0) AS DECIMAL(23,8)) AS posted_debet,
         CAST(coalesce(sum(credit_amount), 0) AS DECIMAL(23,8)) AS posted_credit
  FROM s_postings GROUP BY 1),
touched AS (SELECT on_date, count(*) AS accounts FROM (SELECT DISTINCT on_date, account_rk FROM t_legs) x GROUP BY 1),
mart AS (
  SELECT on_date, CAST(sum(debet_amount) AS DECIMAL(23,8)) AS mart_debet,
         CAST(sum(credit_amount) AS DECIMAL(23,8)) AS mart_credit, count(*) AS mart_rows
  FROM t_turnover GROUP BY 1)
SELECT p.on_date, p.postings, p.posted_debet, p.posted_credit,
       coalesce(m.mart_debet, 0) AS mart_debet, coalesce(m.mart_credit, 0) AS mart_credit,
       coalesce(m.mart_rows, 0) - coalesce(t.accounts, 0) AS diff_accounts
FROM posted p LEFT JOIN touched t USING (on_date) LEFT JOIN mart m USING (on_date)
