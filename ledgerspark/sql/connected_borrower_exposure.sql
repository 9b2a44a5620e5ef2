RECURSIVE links AS (
  SELECT DISTINCT a.client_rk AS x, b.client_rk AS y FROM deal_info a JOIN deal_info b USING (account_rk)
  WHERE a.client_rk IS NOT NULL AND b.client_rk IS NOT NULL),
reach AS (
  SELECT DISTINCT client_rk AS x, client_rk AS y FROM deal_info WHERE client_rk IS NOT NULL
  UNION SELECT r.x, l.y FROM reach r JOIN links l ON r.y = l.x),
groups AS (SELECT x AS client_rk, min(y) AS group_id, count(*) AS group_clients FROM reach GROUP BY x),
deals AS (
  SELECT deal_rk, client_rk, deal_sum FROM deal_info
  QUALIFY row_number() OVER (PARTITION BY deal_rk ORDER BY effective_from_date DESC, deal_sum DESC NULLS LAST, client_rk NULLS LAST) = 1),
totals AS (SELECT group_id, count(*) AS n, sum(deal_sum) AS total FROM deals JOIN groups USING (client_rk) GROUP BY group_id)
SELECT client_rk, group_id, group_clients, coalesce(n, 0) AS group_deals, CAST(coalesce(total, 0) AS DECIMAL(33,8)) AS group_sum
FROM groups LEFT JOIN totals USING (group_id)
