-- uses:
SELECT oper_date, count(*) AS postings,
       count(*) FILTER (WHERE CAST(load_ts AS DATE) - oper_date > 1) AS late,
       CAST(max(CAST(load_ts AS DATE) - oper_date) AS INTEGER) AS max_delay_days
FROM ft_posting_f GROUP BY oper_date
