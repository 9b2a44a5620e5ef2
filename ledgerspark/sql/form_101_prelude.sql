-- Form 101 for the periods of f_period (f, t) from the balances in b_all_balances and the turnover in b_turnover.
f_cov AS (
  SELECT p.f, p.t, a.account_rk, left(a.account_number, 5) AS ledger, a.currency_code IN ('810', '643') AS local
  FROM s_accounts a JOIN f_period p ON a.data_actual_date <= p.f AND a.data_actual_end_date >= p.t),
f_bin AS (SELECT p.f, b.account_rk, b.balance_out_rub AS v FROM b_all_balances b JOIN f_period p ON b.on_date = p.f - 1),
f_bout AS (SELECT p.f, b.account_rk, b.balance_out_rub AS v FROM b_all_balances b JOIN f_period p ON b.on_date = p.t),
f_turn AS (
  SELECT p.f, t.account_rk, sum(t.debet_amount_rub) AS deb, sum(t.credit_amount_rub) AS cre
  FROM b_turnover t JOIN f_period p ON t.on_date BETWEEN p.f AND p.t GROUP BY p.f, t.account_rk),
f_lines AS (
  SELECT c.f, c.t, c.ledger,
    coalesce(sum(i.v) FILTER (WHERE c.local), 0) AS bir, coalesce(sum(i.v) FILTER (WHERE NOT c.local), 0) AS biv,
    coalesce(sum(u.deb) FILTER (WHERE c.local), 0) AS tdr, coalesce(sum(u.deb) FILTER (WHERE NOT c.local), 0) AS tdv,
    coalesce(sum(u.cre) FILTER (WHERE c.local), 0) AS tcr, coalesce(sum(u.cre) FILTER (WHERE NOT c.local), 0) AS tcv,
    coalesce(sum(o.v) FILTER (WHERE c.local), 0) AS bor, coalesce(sum(o.v) FILTER (WHERE NOT c.local), 0) AS bov
  FROM f_cov c
  LEFT JOIN f_bin i ON i.account_rk = c.account_rk AND i.f = c.f
  LEFT JOIN f_bout o ON o.account_rk = c.account_rk AND o.f = c.f
  LEFT JOIN f_turn u ON u.account_rk = c.account_rk AND u.f = c.f
  GROUP BY c.f, c.t, c.ledger),
f_labels AS (
  SELECT p.f, CAST(d.ledger_account AS VARCHAR) AS ledger, d.chapter, d.characteristic
  FROM s_directory d CROSS JOIN f_period p
  WHERE length(CAST(d.ledger_account AS VARCHAR)) = 5
  QUALIFY row_number() OVER (
    PARTITION BY p.f, d.ledger_account
    ORDER BY (d.start_date <= p.t AND (d.end_date IS NULL OR d.end_date >= p.t)) DESC, d.start_date DESC) = 1),
f_report AS (
  SELECT x.f AS from_date, x.t AS to_date, l.chapter, x.ledger AS ledger_account, l.characteristic,
    CAST(bir AS DECIMAL(23,8)) AS balance_in_rub, CAST(biv AS DECIMAL(23,8)) AS balance_in_val,
    CAST(bir + biv AS DECIMAL(23,8)) AS balance_in_total,
    CAST(tdr AS DECIMAL(23,8)) AS turn_deb_rub, CAST(tdv AS DECIMAL(23,8)) AS turn_deb_val,
    CAST(tdr + tdv AS DECIMAL(23,8)) AS turn_deb_total,
    CAST(tcr AS DECIMAL(23,8)) AS turn_cre_rub, CAST(tcv AS DECIMAL(23,8)) AS turn_cre_val,
    CAST(tcr + tcv AS DECIMAL(23,8)) AS turn_cre_total,
    CAST(bor AS DECIMAL(23,8)) AS balance_out_rub, CAST(bov AS DECIMAL(23,8)) AS balance_out_val,
    CAST(bor + bov AS DECIMAL(23,8)) AS balance_out_total
  FROM f_lines x JOIN f_labels l ON l.ledger = x.ledger AND l.f = x.f)
