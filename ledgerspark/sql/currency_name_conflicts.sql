-- uses:
SELECT c.currency_cd, c.dict_rows, c.names,
       (SELECT count(DISTINCT a.account_rk) FROM rd_account a WHERE a.currency_cd = c.currency_cd) AS accounts
FROM (SELECT currency_cd, count(*) AS dict_rows, count(DISTINCT currency_name) AS names
      FROM dict_currency GROUP BY currency_cd HAVING count(*) > 1) c
