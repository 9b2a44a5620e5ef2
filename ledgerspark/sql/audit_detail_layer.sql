found AS (
SELECT 'ft_posting_f' AS table_name, x.column_name, x.rule FROM ft_posting_f r, LATERAL (VALUES
  ('oper_date', 'null', r.oper_date IS NULL),
  ('credit_account_rk', 'null', r.credit_account_rk IS NULL),
  ('debet_account_rk', 'null', r.debet_account_rk IS NULL),
  ('credit_account_rk', 'unknown', r.credit_account_rk NOT IN (SELECT account_rk FROM md_account_d WHERE account_rk IS NOT NULL)),
  ('debet_account_rk', 'unknown', r.debet_account_rk NOT IN (SELECT account_rk FROM md_account_d WHERE account_rk IS NOT NULL))) x(column_name, rule, hit) WHERE x.hit
UNION ALL SELECT 'ft_balance_f' AS table_name, x.column_name, x.rule FROM ft_balance_f r, LATERAL (VALUES
  ('on_date', 'null', r.on_date IS NULL),
  ('account_rk', 'null', r.account_rk IS NULL),
  ('account_rk', 'unknown', r.account_rk NOT IN (SELECT account_rk FROM md_account_d WHERE account_rk IS NOT NULL)),
  ('currency_rk', 'unknown', r.currency_rk NOT IN (SELECT currency_rk FROM md_currency_d WHERE currency_rk IS NOT NULL))) x(column_name, rule, hit) WHERE x.hit
UNION ALL SELECT 'ft_balance_f', 'key', 'repeated' FROM ft_balance_f QUALIFY count(*) OVER (PARTITION BY on_date, account_rk) > 1
UNION ALL SELECT 'md_account_d' AS table_name, x.column_name, x.rule FROM md_account_d r, LATERAL (VALUES
  ('data_actual_date', 'null', r.data_actual_date IS NULL),
  ('data_actual_end_date', 'null', r.data_actual_end_date IS NULL),
  ('account_rk', 'null', r.account_rk IS NULL),
  ('account_number', 'null', r.account_number IS NULL),
  ('char_type', 'null', r.char_type IS NULL),
  ('currency_rk', 'null', r.currency_rk IS NULL),
  ('currency_code', 'null', r.currency_code IS NULL),
  ('account_number', 'length', length(r.account_number) > 20),
  ('char_type', 'length', length(r.char_type) > 1),
  ('currency_code', 'length', length(r.currency_code) > 3),
  ('currency_rk', 'unknown', r.currency_rk NOT IN (SELECT currency_rk FROM md_currency_d WHERE currency_rk IS NOT NULL))) x(column_name, rule, hit) WHERE x.hit
UNION ALL SELECT 'md_account_d', 'key', 'repeated' FROM md_account_d QUALIFY count(*) OVER (PARTITION BY data_actual_date, account_rk) > 1
UNION ALL SELECT 'md_currency_d' AS table_name, x.column_name, x.rule FROM md_currency_d r, LATERAL (VALUES
  ('currency_rk', 'null', r.currency_rk IS NULL),
  ('data_actual_date', 'null', r.data_actual_date IS NULL),
  ('currency_code', 'length', length(r.currency_code) > 3),
  ('code_iso_char', 'length', length(r.code_iso_char) > 3)) x(column_name, rule, hit) WHERE x.hit
UNION ALL SELECT 'md_currency_d', 'key', 'repeated' FROM md_currency_d QUALIFY count(*) OVER (PARTITION BY currency_rk, data_actual_date) > 1
UNION ALL SELECT 'md_exchange_rate_d' AS table_name, x.column_name, x.rule FROM md_exchange_rate_d r, LATERAL (VALUES
  ('data_actual_date', 'null', r.data_actual_date IS NULL),
  ('currency_rk', 'null', r.currency_rk IS NULL),
  ('code_iso_num', 'length', length(r.code_iso_num) > 3),
  ('currency_rk', 'unknown', r.currency_rk NOT IN (SELECT currency_rk FROM md_currency_d WHERE currency_rk IS NOT NULL))) x(column_name, rule, hit) WHERE x.hit
UNION ALL SELECT 'md_exchange_rate_d', 'key', 'repeated' FROM md_exchange_rate_d QUALIFY count(*) OVER (PARTITION BY data_actual_date, currency_rk) > 1
UNION ALL SELECT 'md_ledger_account_s' AS table_name, x.column_name, x.rule FROM md_ledger_account_s r, LATERAL (VALUES
  ('ledger_account', 'null', r.ledger_account IS NULL),
  ('start_date', 'null', r.start_date IS NULL),
  ('chapter', 'length', length(r.chapter) > 1),
  ('chapter_name', 'length', length(r.chapter_name) > 16),
  ('section_name', 'length', length(r.section_name) > 22),
  ('subsection_name', 'length', length(r.subsection_name) > 21),
  ('ledger1_account_name', 'length', length(r.ledger1_account_name) > 47),
  ('ledger_account_name', 'length', length(r.ledger_account_name) > 153),
  ('characteristic', 'length', length(r.characteristic) > 1)) x(column_name, rule, hit) WHERE x.hit
UNION ALL SELECT 'md_ledger_account_s', 'key', 'repeated' FROM md_ledger_account_s QUALIFY count(*) OVER (PARTITION BY ledger_account, start_date) > 1)
SELECT table_name, column_name, rule, count(*) AS bad_rows FROM found GROUP BY ALL
