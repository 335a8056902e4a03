"""Reference SQL of the product jobs, as plain SQL (DuckDB dialect) over the landed tables."""

# Snapshot lines cut by the layout of their file date, trimmed and typed.
CONFORMED_CTE = """
WITH body AS (
  SELECT file_name, line_no, line,
    strptime(regexp_extract(file_name, '^prod_([0-9]{8})', 1), '%Y%m%d')::DATE AS file_date
  FROM product_lines WHERE line_no > 0),
cut AS (
  SELECT file_name, line_no, file_date,
    substr(line, 1, 12) AS product_code,
    CASE WHEN file_date < DATE '2024-03-01' THEN substr(line, 13, 40) ELSE substr(line, 13, 60) END AS product_name,
    CASE WHEN file_date < DATE '2024-03-01' THEN substr(line, 53, 10) ELSE substr(line, 73, 10) END AS category,
    CASE WHEN file_date < DATE '2024-03-01' THEN substr(line, 63, 14) ELSE substr(line, 83, 14) END AS unit_price,
    CASE WHEN file_date < DATE '2024-03-01' THEN substr(line, 77, 10) ELSE substr(line, 97, 10) END AS stock,
    CASE WHEN file_date < DATE '2024-03-01' THEN substr(line, 87, 10) ELSE substr(line, 107, 10) END AS weight_kg,
    CASE WHEN file_date < DATE '2024-03-01' THEN substr(line, 97, 19) ELSE substr(line, 117, 19) END AS launch_ts,
    CASE WHEN file_date < DATE '2024-03-01' THEN substr(line, 116) ELSE substr(line, 136) END AS description
  FROM body),
cleaned AS (
  SELECT file_name, line_no, file_date,
    CASE WHEN lower(trim(product_code)) = 'null' THEN NULL ELSE trim(product_code) END AS product_code,
    CASE WHEN lower(trim(product_name)) = 'null' THEN NULL ELSE trim(product_name) END AS product_name,
    CASE WHEN lower(trim(category)) = 'null' THEN NULL ELSE trim(category) END AS category,
    CASE WHEN lower(trim(unit_price)) = 'null' THEN NULL ELSE trim(unit_price) END AS unit_price,
    CASE WHEN lower(trim(stock)) = 'null' THEN NULL ELSE trim(stock) END AS stock,
    CASE WHEN lower(trim(weight_kg)) = 'null' THEN NULL ELSE trim(weight_kg) END AS weight_kg,
    CASE WHEN lower(trim(launch_ts)) = 'null' THEN NULL ELSE trim(launch_ts) END AS launch_ts,
    CASE WHEN lower(trim(description)) = 'null' THEN NULL ELSE trim(description) END AS description
  FROM cut),
conformed AS (
  SELECT file_name, line_no, file_date, product_code, product_name, category,
    CASE WHEN regexp_full_match(unit_price, '[+-]?[0-9]{0,6}(\\.[0-9]{0,4})?') AND regexp_matches(unit_price, '[0-9]')
         THEN TRY_CAST(unit_price AS DECIMAL(10,4)) END AS unit_price,
    CASE WHEN regexp_full_match(stock, '[+-]?[0-9]+') THEN TRY_CAST(stock AS INTEGER) END AS stock,
    CASE WHEN regexp_full_match(weight_kg, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(weight_kg AS DOUBLE) END AS weight_kg,
    CASE WHEN regexp_full_match(launch_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(launch_ts, '%Y-%m-%d %H:%M:%S') END AS launch_ts,
    description
  FROM cleaned)
"""

CONFORM_SQL = CONFORMED_CTE + "SELECT * FROM conformed"

DQ_SUMMARY_SQL = CONFORMED_CTE + """,
s AS (SELECT * FROM conformed WHERE file_date = DATE '2024-02-01'),
f AS (SELECT
  product_code IS NULL AS f1,
  NOT coalesce(regexp_full_match(product_code, 'P[0-9]{9}'), true) AS f2,
  product_code IS NOT NULL AND count(*) OVER (PARTITION BY product_code) > 1 AS f3,
  NOT coalesce(length(product_name) BETWEEN 3 AND 40, true) AS f4,
  NOT coalesce(unit_price BETWEEN 0.01 AND 99999.9999, true) AS f5,
  NOT coalesce(launch_ts BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2024-02-01 00:00:00', true) AS f6,
  category IS NULL AS f7, stock IS NULL AS f8 FROM s),
c AS (SELECT count(*) AS total, count(*) FILTER (f1) AS e1, count(*) FILTER (f2) AS e2, count(*) FILTER (f3) AS e3,
  count(*) FILTER (f4) AS e4, count(*) FILTER (f5) AS e5, count(*) FILTER (f6) AS e6, count(*) FILTER (f7) AS e7,
  count(*) FILTER (f8) AS e8 FROM f),
r AS (SELECT * FROM (VALUES (1, 'product_code', 1023, 'ERROR'), (2, 'product_code', 1041, 'ERROR'),
  (3, 'product_code', 1018, 'ERROR'), (4, 'product_name', 1020, 'WARNING'), (5, 'unit_price', 1021, 'WARNING'),
  (6, 'launch_ts', 1022, 'WARNING'), (7, 'category', 1023, 'WARNING'), (8, 'stock', 1023, 'WARNING'))
  v(dq_id, column_name, dq_error_code, dq_notification))
SELECT r.dq_id, r.column_name, r.dq_error_code, r.dq_notification, c.total AS rows_total,
  c.total - e.err AS rows_ok, e.err AS rows_error,
  r.dq_notification = 'ERROR' AND e.err > 0 AS is_error, r.dq_notification = 'WARNING' AND e.err > 0 AS is_warning
FROM r, c, LATERAL (SELECT CASE r.dq_id WHEN 1 THEN c.e1 WHEN 2 THEN c.e2 WHEN 3 THEN c.e3 WHEN 4 THEN c.e4
  WHEN 5 THEN c.e5 WHEN 6 THEN c.e6 WHEN 7 THEN c.e7 ELSE c.e8 END AS err) e
"""

# The January snapshot merged into the stored master.
FULL_LOAD_CTE = CONFORMED_CTE + """,
feed AS (SELECT DISTINCT product_code, product_name, category, unit_price, stock, weight_kg, launch_ts, description
         FROM conformed WHERE file_name LIKE 'prod_20240101_%'),
checked AS (SELECT *,
  NOT coalesce(regexp_full_match(product_code, 'P[0-9]{9}'), true)
  OR (product_code IS NOT NULL AND count(*) OVER (PARTITION BY product_code) > 1)
  OR product_code IS NULL OR product_name IS NULL OR category IS NULL OR unit_price IS NULL OR launch_ts IS NULL AS bad
  FROM feed),
kept AS (SELECT * FROM checked WHERE NOT bad),
present AS (SELECT DISTINCT product_code FROM feed WHERE product_code IS NOT NULL),
j AS (
  SELECT m.product_code AS o_code, k.product_code AS k_code, m.*, 
    k.product_name AS n_name, k.category AS n_category, k.unit_price AS n_price, k.stock AS n_stock,
    k.weight_kg AS n_weight, k.launch_ts AS n_launch, k.description AS n_description,
    CASE
      WHEN m.product_code IS NULL THEN 'insert'
      WHEN k.product_code IS NOT NULL AND (m.mdm_statusreg = 0
        OR m.product_name IS DISTINCT FROM k.product_name OR m.category IS DISTINCT FROM k.category
        OR m.unit_price IS DISTINCT FROM k.unit_price OR m.stock IS DISTINCT FROM k.stock
        OR m.weight_kg IS DISTINCT FROM k.weight_kg OR m.launch_ts IS DISTINCT FROM k.launch_ts
        OR m.description IS DISTINCT FROM k.description) THEN 'update'
      WHEN k.product_code IS NULL AND m.mdm_statusreg = 1
        AND m.product_code NOT IN (SELECT product_code FROM present) THEN 'delete'
      ELSE 'unchanged' END AS action
  FROM product_master m FULL OUTER JOIN kept k ON m.product_code = k.product_code)
"""

FULL_LOAD_SQL = FULL_LOAD_CTE + """
SELECT coalesce(o_code, k_code) AS product_code,
  CASE WHEN action IN ('insert', 'update') THEN n_name ELSE product_name END AS product_name,
  CASE WHEN action IN ('insert', 'update') THEN n_category ELSE category END AS category,
  CASE WHEN action IN ('insert', 'update') THEN n_price ELSE unit_price END AS unit_price,
  CASE WHEN action IN ('insert', 'update') THEN n_stock ELSE stock END AS stock,
  CASE WHEN action IN ('insert', 'update') THEN n_weight ELSE weight_kg END AS weight_kg,
  CASE WHEN action IN ('insert', 'update') THEN n_launch ELSE launch_ts END AS launch_ts,
  CASE WHEN action IN ('insert', 'update') THEN n_description ELSE description END AS description,
  CASE WHEN action = 'insert' THEN TIMESTAMPTZ '2024-01-01 06:00:00+00' ELSE mdm_fhnew END AS mdm_fhnew,
  CASE WHEN action = 'insert' THEN NULL WHEN action IN ('update', 'delete') THEN TIMESTAMPTZ '2024-01-01 06:00:00+00'
       ELSE mdm_fhchange END AS mdm_fhchange,
  CASE WHEN action = 'insert' THEN 'load_products' ELSE mdm_processnew END AS mdm_processnew,
  CASE WHEN action = 'insert' THEN NULL WHEN action IN ('update', 'delete') THEN 'load_products'
       ELSE mdm_processchange END AS mdm_processchange,
  CASE WHEN action IN ('insert', 'update') THEN 1 WHEN action = 'delete' THEN 0 ELSE mdm_statusreg END AS mdm_statusreg
FROM j WHERE o_code IS NOT NULL OR k_code IS NOT NULL
"""

LOAD_OUTCOMES_SQL = FULL_LOAD_CTE + """
SELECT o.outcome, coalesce(c.n, 0) AS rows FROM (VALUES ('excluded'), ('inserted'), ('updated'), ('deleted'),
  ('unchanged')) o(outcome)
LEFT JOIN (
  SELECT CASE action WHEN 'insert' THEN 'inserted' WHEN 'update' THEN 'updated' WHEN 'delete' THEN 'deleted'
         ELSE 'unchanged' END AS outcome, count(*) AS n FROM j GROUP BY 1
  UNION ALL SELECT 'excluded', count(*) FROM checked WHERE bad) c USING (outcome)
"""

CONTROL_RECORDS_SQL = """
SELECT f.file_name,
  CASE WHEN regexp_full_match(string_split(c.line, '|')[2], '[0-9]{8}')
       THEN try_strptime(string_split(c.line, '|')[2], '%Y%m%d')::DATE END AS declared_date,
  CASE WHEN regexp_full_match(string_split(c.line, '|')[3], '[0-9]+')
       THEN TRY_CAST(string_split(c.line, '|')[3] AS BIGINT) END AS declared_rows,
  trim(string_split(c.line, '|')[4]) AS source_system,
  f.actual_rows,
  coalesce(CASE WHEN regexp_full_match(string_split(c.line, '|')[3], '[0-9]+')
       THEN TRY_CAST(string_split(c.line, '|')[3] AS BIGINT) END = f.actual_rows, false) AS matches
FROM (SELECT file_name, count(*) FILTER (WHERE line_no > 0) AS actual_rows FROM product_lines GROUP BY 1) f
LEFT JOIN (SELECT file_name, line FROM product_lines WHERE line_no = 0) c USING (file_name)
"""

UNIQUE_NAMES_SQL = """
SELECT product_code, product_name, name_rows, 2006 AS dq_error_code FROM (
  SELECT product_code, product_name, count(*) OVER (PARTITION BY product_name) AS name_rows
  FROM product_master WHERE mdm_statusreg = 1 AND product_name IS NOT NULL) WHERE name_rows > 1
"""

CONDITIONAL_FNS_SQL = """
SELECT product_code, coalesce(stock, 0) AS stock_or_zero,
  CASE WHEN unit_price < 10 THEN 'low' WHEN unit_price < 100 THEN 'mid' ELSE 'high' END AS price_band,
  trunc(unit_price * 100)::BIGINT AS price_cents, 5000 - coalesce(stock, 0) AS stock_gap,
  (-unit_price)::DECIMAL(10,4) AS neg_price, coalesce(weight_kg, 1.0) AS weight_or_default
FROM product_master
"""

# Feed of the February snapshot, checked by the feed rules.
FEBRUARY_FEED_CTE = CONFORMED_CTE + """,
feed AS (SELECT DISTINCT product_code, product_name, category, unit_price, stock, weight_kg, launch_ts, description
         FROM conformed WHERE file_name LIKE 'prod_20240201_%'),
checked AS (SELECT *,
  NOT coalesce(regexp_full_match(product_code, 'P[0-9]{9}'), true)
  OR (product_code IS NOT NULL AND count(*) OVER (PARTITION BY product_code) > 1)
  OR product_code IS NULL OR product_name IS NULL OR category IS NULL OR unit_price IS NULL OR launch_ts IS NULL AS bad
  FROM feed),
kept AS (SELECT * FROM checked WHERE NOT bad)
"""

INSERT_NEW_SQL = FEBRUARY_FEED_CTE + """
SELECT product_code, product_name, category, unit_price, stock, weight_kg, launch_ts, description, mdm_fhnew,
  mdm_fhchange, mdm_processnew, mdm_processchange, mdm_statusreg FROM product_master
UNION ALL
SELECT product_code, product_name, category, unit_price, stock, weight_kg, launch_ts, description,
  TIMESTAMPTZ '2024-02-01 06:00:00+00', NULL, 'load_products_new', NULL, 1
FROM kept WHERE product_code NOT IN (SELECT product_code FROM product_master)
"""

UPDATE_ONLY_SQL = FEBRUARY_FEED_CTE + """,
j AS (SELECT m.*, k.product_code IS NOT NULL AND (
    m.product_name IS DISTINCT FROM k.product_name OR m.category IS DISTINCT FROM k.category
    OR m.unit_price IS DISTINCT FROM k.unit_price OR m.stock IS DISTINCT FROM k.stock
    OR m.weight_kg IS DISTINCT FROM k.weight_kg OR m.launch_ts IS DISTINCT FROM k.launch_ts
    OR m.description IS DISTINCT FROM k.description) AS upd,
  k.product_name AS n_name, k.category AS n_category, k.unit_price AS n_price, k.stock AS n_stock,
  k.weight_kg AS n_weight, k.launch_ts AS n_launch, k.description AS n_description
  FROM product_master m LEFT JOIN kept k USING (product_code))
SELECT product_code,
  CASE WHEN upd THEN n_name ELSE product_name END AS product_name,
  CASE WHEN upd THEN n_category ELSE category END AS category,
  CASE WHEN upd THEN n_price ELSE unit_price END AS unit_price,
  CASE WHEN upd THEN n_stock ELSE stock END AS stock,
  CASE WHEN upd THEN n_weight ELSE weight_kg END AS weight_kg,
  CASE WHEN upd THEN n_launch ELSE launch_ts END AS launch_ts,
  CASE WHEN upd THEN n_description ELSE description END AS description,
  mdm_fhnew,
  CASE WHEN upd THEN TIMESTAMPTZ '2024-02-01 06:00:00+00' ELSE mdm_fhchange END AS mdm_fhchange,
  mdm_processnew,
  CASE WHEN upd THEN 'load_products_upd' ELSE mdm_processchange END AS mdm_processchange,
  mdm_statusreg,
  CASE WHEN upd AND unit_price IS DISTINCT FROM n_price THEN unit_price END AS unit_price_old,
  CASE WHEN upd AND unit_price IS DISTINCT FROM n_price THEN TIMESTAMPTZ '2024-02-01 06:00:00+00' END
    AS unit_price_fhchange,
  CASE WHEN upd AND unit_price IS DISTINCT FROM n_price THEN 'load_products_upd' END AS unit_price_processlog,
  CASE WHEN upd AND stock IS DISTINCT FROM n_stock THEN stock END AS stock_old,
  CASE WHEN upd AND stock IS DISTINCT FROM n_stock THEN TIMESTAMPTZ '2024-02-01 06:00:00+00' END AS stock_fhchange,
  CASE WHEN upd AND stock IS DISTINCT FROM n_stock THEN 'load_products_upd' END AS stock_processlog
FROM j
"""

MAPPING_RULES_SQL = FEBRUARY_FEED_CTE + """,
present AS (SELECT DISTINCT product_code FROM feed WHERE product_code IS NOT NULL),
j AS (
  SELECT m.product_code AS o_code, k.product_code AS k_code, m.*,
    k.product_name AS n_name, k.category AS n_category, k.unit_price AS n_price, k.stock AS n_stock,
    k.weight_kg AS n_weight, k.launch_ts AS n_launch,
    CASE
      WHEN m.product_code IS NULL THEN 'insert'
      WHEN k.product_code IS NOT NULL AND (m.mdm_statusreg = 0
        OR m.product_name IS DISTINCT FROM k.product_name OR m.category IS DISTINCT FROM k.category
        OR m.unit_price IS DISTINCT FROM k.unit_price OR m.stock IS DISTINCT FROM k.stock
        OR m.weight_kg IS DISTINCT FROM k.weight_kg) THEN 'update'
      WHEN k.product_code IS NULL AND m.mdm_statusreg = 1
        AND m.product_code NOT IN (SELECT product_code FROM present) THEN 'delete'
      ELSE 'unchanged' END AS action
  FROM product_master m FULL OUTER JOIN kept k ON m.product_code = k.product_code)
SELECT coalesce(o_code, k_code) AS product_code,
  CASE WHEN action IN ('insert', 'update') THEN n_name ELSE product_name END AS product_name,
  CASE WHEN action IN ('insert', 'update') THEN n_category ELSE category END AS category,
  CASE WHEN action IN ('insert', 'update') THEN n_price ELSE unit_price END AS unit_price,
  CASE WHEN action IN ('insert', 'update') THEN n_stock ELSE stock END AS stock,
  CASE WHEN action = 'insert' THEN coalesce(n_weight, 0.0) WHEN action = 'update' THEN n_weight ELSE weight_kg END
    AS weight_kg,
  CASE WHEN action = 'insert' THEN n_launch ELSE launch_ts END AS launch_ts,
  CASE WHEN action = 'insert' THEN 'n/a' ELSE description END AS description,
  CASE WHEN action = 'insert' THEN TIMESTAMPTZ '2024-02-01 06:00:00+00' ELSE mdm_fhnew END AS mdm_fhnew,
  CASE WHEN action = 'insert' THEN NULL WHEN action IN ('update', 'delete') THEN TIMESTAMPTZ '2024-02-01 06:00:00+00'
       ELSE mdm_fhchange END AS mdm_fhchange,
  CASE WHEN action = 'insert' THEN 'load_products' ELSE mdm_processnew END AS mdm_processnew,
  CASE WHEN action = 'insert' THEN NULL WHEN action IN ('update', 'delete') THEN 'load_products'
       ELSE mdm_processchange END AS mdm_processchange,
  CASE WHEN action IN ('insert', 'update') THEN 1 WHEN action = 'delete' THEN 0 ELSE mdm_statusreg END AS mdm_statusreg
FROM j WHERE o_code IS NOT NULL OR k_code IS NOT NULL
"""

CHANGE_TRACE_SQL = FULL_LOAD_CTE + """,
u AS (SELECT * FROM j WHERE action = 'update'),
cells AS (
  SELECT o_code AS product_code, 'product_name' AS c, product_name AS o, n_name AS n FROM u
  UNION ALL SELECT o_code, 'category', category, n_category FROM u
  UNION ALL SELECT o_code, 'unit_price', CAST(unit_price AS VARCHAR), CAST(n_price AS VARCHAR) FROM u
  UNION ALL SELECT o_code, 'stock', CAST(stock AS VARCHAR), CAST(n_stock AS VARCHAR) FROM u
  UNION ALL SELECT o_code, 'weight_kg', CAST(weight_kg AS VARCHAR), CAST(n_weight AS VARCHAR) FROM u
  UNION ALL SELECT o_code, 'launch_ts', strftime(launch_ts, '%Y-%m-%d %H:%M:%S'), strftime(n_launch, '%Y-%m-%d %H:%M:%S')
    FROM u
  UNION ALL SELECT o_code, 'description', description, n_description FROM u)
SELECT product_code, c AS mdm_columnname, o AS mdm_oldvalue, n AS mdm_newvalue,
  TIMESTAMPTZ '2024-01-01 06:00:00+00' AS mdm_fhchange, 'load_products' AS mdm_processchange
FROM cells WHERE o IS DISTINCT FROM n
"""

STRING_FNS_SQL = """
SELECT product_code, lower(product_code) AS code_lower, upper(product_name) AS name_upper,
  length(product_name) AS name_length, starts_with(product_code, 'P') AS starts_p,
  string_split(product_name, ' ')[1] AS first_word, string_split(product_name, ' ')[2] AS second_word,
  regexp_matches(product_name, '[^\\x00-\\x7F]') AS non_ascii
FROM product_master
"""

DATE_FNS_SQL = """
SELECT product_code, year(launch_ts)::INT AS launch_year, month(launch_ts)::INT AS launch_month,
  (CAST(launch_ts AS DATE) + INTERVAL 3 MONTH)::DATE AS review_date,
  launch_ts >= TIMESTAMPTZ '2021-01-01 00:00:00+00' AS launched_2021_on,
  date_trunc('month', CAST(mdm_fhchange AS DATE))::DATE AS first_change_month
FROM product_master
"""

EMPTY_TARGET_LOAD_SQL = FULL_LOAD_CTE.replace("FROM product_master m FULL OUTER JOIN", "FROM (SELECT * FROM product_master WHERE false) m FULL OUTER JOIN") + """
SELECT k_code AS product_code, n_name AS product_name, n_category AS category, n_price AS unit_price,
  n_stock AS stock, n_weight AS weight_kg, n_launch AS launch_ts, n_description AS description,
  TIMESTAMPTZ '2024-01-01 06:00:00+00' AS mdm_fhnew, NULL AS mdm_fhchange, 'load_products' AS mdm_processnew,
  NULL AS mdm_processchange, 1 AS mdm_statusreg
FROM j WHERE k_code IS NOT NULL
"""

AUDIT_RENAME_SQL = "SELECT * EXCLUDE (mdm_fhnew, mdm_fhchange, mdm_processnew, mdm_processchange, mdm_statusreg), " \
    "mdm_fhnew AS created_at, mdm_fhchange AS changed_at, mdm_processnew AS created_by, " \
    "mdm_processchange AS changed_by, mdm_statusreg AS row_status FROM (" + FULL_LOAD_SQL + ")"

NEW_ROWS_LIMIT_SQL = CONFORMED_CTE + """,
feed AS (SELECT DISTINCT file_date, product_code, product_name, category, unit_price, stock, weight_kg, launch_ts,
  description FROM conformed),
checked AS (SELECT *,
  NOT coalesce(regexp_full_match(product_code, 'P[0-9]{9}'), true)
  OR (product_code IS NOT NULL AND count(*) OVER (PARTITION BY file_date, product_code) > 1)
  OR product_code IS NULL OR product_name IS NULL OR category IS NULL OR unit_price IS NULL OR launch_ts IS NULL AS bad
  FROM feed),
n AS (SELECT file_date, count(DISTINCT product_code) FILTER (WHERE NOT bad
  AND product_code NOT IN (SELECT product_code FROM product_master)) AS new_rows FROM checked GROUP BY 1),
a AS (SELECT count(*) FILTER (WHERE mdm_statusreg = 1) AS active_rows FROM product_master)
SELECT file_date AS snapshot_date, new_rows, active_rows,
  CASE WHEN new_rows > 2000 THEN 1005 WHEN new_rows > 0.05 * active_rows THEN 1006 END AS error_code FROM n, a
"""

DQ_VIOLATIONS_SQL = CONFORMED_CTE + """,
s AS (SELECT * FROM conformed WHERE file_date = DATE '2024-02-01'),
f AS (SELECT file_name, line_no, product_code,
  product_code IS NULL AS f1,
  NOT coalesce(regexp_full_match(product_code, 'P[0-9]{9}'), true) AS f2,
  product_code IS NOT NULL AND count(*) OVER (PARTITION BY product_code) > 1 AS f3,
  NOT coalesce(length(product_name) BETWEEN 3 AND 40, true) AS f4,
  NOT coalesce(unit_price BETWEEN 0.01 AND 99999.9999, true) AS f5,
  NOT coalesce(launch_ts BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2024-02-01 00:00:00', true) AS f6,
  category IS NULL AS f7, stock IS NULL AS f8 FROM s)
SELECT file_name, line_no, product_code, r.id AS dq_dq_id, r.col AS dq_error_columnname, r.code AS dq_error_code,
  r.sev AS dq_error_notification
FROM f, (VALUES (1, 'product_code', 1023, 'ERROR'), (2, 'product_code', 1041, 'ERROR'),
  (3, 'product_code', 1018, 'ERROR'), (4, 'product_name', 1020, 'WARNING'), (5, 'unit_price', 1021, 'WARNING'),
  (6, 'launch_ts', 1022, 'WARNING'), (7, 'category', 1023, 'WARNING'), (8, 'stock', 1023, 'WARNING')) r(id, col, code, sev)
WHERE (r.id = 1 AND f1) OR (r.id = 2 AND f2) OR (r.id = 3 AND f3) OR (r.id = 4 AND f4) OR (r.id = 5 AND f5)
  OR (r.id = 6 AND f6) OR (r.id = 7 AND f7) OR (r.id = 8 AND f8)
"""

CONFORM_UNTRIMMED_SQL = CONFORMED_CTE.replace(
    "CASE WHEN lower(trim(product_code)) = 'null' THEN NULL ELSE trim(product_code) END",
    "CASE WHEN lower(product_code) = 'null' THEN NULL ELSE product_code END").replace(
    "CASE WHEN lower(trim(product_name)) = 'null' THEN NULL ELSE trim(product_name) END",
    "CASE WHEN lower(product_name) = 'null' THEN NULL ELSE product_name END").replace(
    "CASE WHEN lower(trim(category)) = 'null' THEN NULL ELSE trim(category) END",
    "CASE WHEN lower(category) = 'null' THEN NULL ELSE category END").replace(
    "CASE WHEN lower(trim(description)) = 'null' THEN NULL ELSE trim(description) END",
    "CASE WHEN lower(description) = 'null' THEN NULL ELSE description END") + "SELECT * FROM conformed"

CELLS_SQL = """
WITH m AS (SELECT * FROM product_master),
c AS (
  SELECT product_code AS row_key, 'd' AS family, 'product_name' AS qualifier, product_name AS value FROM m
  UNION ALL SELECT product_code, 'd', 'category', category FROM m
  UNION ALL SELECT product_code, 'd', 'unit_price', CAST(unit_price AS VARCHAR) FROM m
  UNION ALL SELECT product_code, 'd', 'stock', CAST(stock AS VARCHAR) FROM m
  UNION ALL SELECT product_code, 'd', 'weight_kg', CAST(weight_kg AS VARCHAR) FROM m
  UNION ALL SELECT product_code, 'd', 'launch_ts', CAST(CAST(launch_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS VARCHAR) FROM m
  UNION ALL SELECT product_code, 'd', 'description', description FROM m
  UNION ALL SELECT product_code, 'm', 'mdm_fhnew', CAST(CAST(mdm_fhnew AT TIME ZONE 'UTC' AS TIMESTAMP) AS VARCHAR) FROM m
  UNION ALL SELECT product_code, 'm', 'mdm_fhchange', CAST(CAST(mdm_fhchange AT TIME ZONE 'UTC' AS TIMESTAMP) AS VARCHAR)
    FROM m
  UNION ALL SELECT product_code, 'm', 'mdm_processnew', mdm_processnew FROM m
  UNION ALL SELECT product_code, 'm', 'mdm_processchange', mdm_processchange FROM m
  UNION ALL SELECT product_code, 'm', 'mdm_statusreg', CAST(mdm_statusreg AS VARCHAR) FROM m)
SELECT *, value IS NULL AS delete_cell FROM c
"""

# Correction files in (file date, file name) order; failing files skipped.
PATCH_SQL = """
WITH ev AS (SELECT *, strptime(regexp_extract(patch_file, '_([0-9]{8})_', 1), '%Y%m%d')::DATE AS d,
    starts_with(patch_file, 'patch_price') AS is_price FROM product_patches),
dup AS (SELECT DISTINCT patch_file FROM ev WHERE product_code IS NOT NULL GROUP BY patch_file, product_code
        HAVING count(*) > 1),
unk AS (SELECT DISTINCT patch_file FROM ev
        WHERE product_code IS NULL OR product_code NOT IN (SELECT product_code FROM product_master)),
np AS (SELECT DISTINCT patch_file FROM ev WHERE is_price AND unit_price IS NULL),
ok AS (SELECT * FROM ev WHERE patch_file NOT IN (SELECT patch_file FROM dup)
       AND patch_file NOT IN (SELECT patch_file FROM unk) AND patch_file NOT IN (SELECT patch_file FROM np)),
pe AS (SELECT o.product_code, o.d, o.patch_file, o.unit_price AS v,
         CASE WHEN row_number() OVER w = 1 THEN m.unit_price ELSE lag(o.unit_price) OVER w END AS prev,
         row_number() OVER (PARTITION BY o.product_code ORDER BY o.d DESC, o.patch_file DESC) AS last
       FROM ok o JOIN product_master m USING (product_code) WHERE o.is_price
       WINDOW w AS (PARTITION BY o.product_code ORDER BY o.d, o.patch_file)),
se AS (SELECT o.product_code, o.d, o.patch_file, o.stock AS v,
         CASE WHEN row_number() OVER w = 1 THEN m.stock ELSE lag(o.stock) OVER w END AS prev,
         row_number() OVER (PARTITION BY o.product_code ORDER BY o.d DESC, o.patch_file DESC) AS last
       FROM ok o JOIN product_master m USING (product_code) WHERE NOT o.is_price
       WINDOW w AS (PARTITION BY o.product_code ORDER BY o.d, o.patch_file)),
ts AS (SELECT product_code, max(d) AS d FROM (
         SELECT product_code, d FROM pe WHERE v IS DISTINCT FROM prev
         UNION ALL SELECT product_code, d FROM se WHERE v IS DISTINCT FROM prev) GROUP BY 1)
SELECT m.product_code, m.product_name, m.category,
  CASE WHEN p.product_code IS NOT NULL THEN p.v ELSE m.unit_price END AS unit_price,
  CASE WHEN s.product_code IS NOT NULL THEN s.v ELSE m.stock END AS stock,
  m.weight_kg, m.launch_ts, m.description, m.mdm_fhnew,
  CASE WHEN t.product_code IS NOT NULL THEN (t.d + INTERVAL 7 HOUR)::TIMESTAMP AT TIME ZONE 'UTC'
       ELSE m.mdm_fhchange END AS mdm_fhchange,
  m.mdm_processnew,
  CASE WHEN t.product_code IS NOT NULL THEN 'patch_products' ELSE m.mdm_processchange END AS mdm_processchange,
  m.mdm_statusreg
FROM product_master m
LEFT JOIN (SELECT * FROM pe WHERE last = 1) p USING (product_code)
LEFT JOIN (SELECT * FROM se WHERE last = 1) s USING (product_code)
LEFT JOIN ts t USING (product_code)
"""

# The correction job's log: per file, its date, rows and the first failed
# check in order (1046 repeated key, 1045 unknown or NULL key, 1023 missing price).
PATCH_OUTCOMES_SQL = """
WITH ev AS (SELECT *, strptime(regexp_extract(patch_file, '_([0-9]{8})_', 1), '%Y%m%d')::DATE AS d,
    starts_with(patch_file, 'patch_price') AS is_price FROM product_patches),
dup AS (SELECT DISTINCT patch_file FROM ev WHERE product_code IS NOT NULL GROUP BY patch_file, product_code
        HAVING count(*) > 1),
unk AS (SELECT DISTINCT patch_file FROM ev
        WHERE product_code IS NULL OR product_code NOT IN (SELECT product_code FROM product_master)),
np AS (SELECT DISTINCT patch_file FROM ev WHERE is_price AND unit_price IS NULL),
f AS (SELECT patch_file, min(d) AS file_date, count(*) AS patch_rows FROM ev GROUP BY patch_file),
j AS (SELECT f.*, CASE WHEN patch_file IN (SELECT patch_file FROM dup) THEN 1046
                      WHEN patch_file IN (SELECT patch_file FROM unk) THEN 1045
                      WHEN patch_file IN (SELECT patch_file FROM np) THEN 1023 END AS error_code FROM f)
SELECT *, coalesce(CAST(error_code AS VARCHAR), 'applied') AS outcome FROM j
"""

# Round trips through a storage format return the master unchanged.
MASTER_SQL = "SELECT * FROM product_master"

# Rules that exclude rows see the whole March snapshot, the others what is left.
SEVERITY_LEVELS_SQL = "WITH conformed AS (" + CONFORM_SQL + """),
feed AS (SELECT product_code, product_name, category, unit_price, stock, weight_kg, launch_ts, description
  FROM conformed WHERE file_date = DATE '2024-03-01' GROUP BY ALL),
a AS (SELECT *, product_code IS NOT NULL AND count(*) OVER (PARTITION BY product_code) > 1 AS f1,
  coalesce(length(product_name) < 10, false) AS f2 FROM feed),
b AS (SELECT * FROM a WHERE NOT f1 AND NOT f2),
seen AS (SELECT count(*) AS n, count(*) FILTER (f1) AS e1, count(*) FILTER (f2) AS e2 FROM a),
later AS (SELECT count(*) AS n, count(*) FILTER (length(product_name) > 40) AS e3, count(*) FILTER (unit_price IS NULL) AS e4,
  count(*) FILTER (unit_price > 100) AS e5, count(*) FILTER (category IS NULL) AS e6 FROM b)
SELECT 1 AS dq_id, 'product_code' AS column_name, 1018 AS dq_error_code, 'ERROR_PK' AS dq_external_code,
  'WARNING_EXCLUDE' AS dq_notification, n AS rows_total, e1 AS rows_error, false AS is_error FROM seen
UNION ALL SELECT 2, 'product_name', 1020, 'ERROR_LEN_MIN', 'WARNING_EXCLUDE', n, e2, false FROM seen
UNION ALL SELECT 3, 'product_name', 1020, 'ERROR_LEN_MAX', 'WARNING', n, e3, false FROM later
UNION ALL SELECT 4, 'unit_price', 1023, 'ERROR_NULL', 'ERROR', n, e4, e4 > 0 FROM later
UNION ALL SELECT 5, 'unit_price', 1021, 'ERROR_DECIMAL_MAX', 'WARNING', n, e5, false FROM later
UNION ALL SELECT 6, 'category', 1023, 'ERROR_NULL', 'ERROR', n, e6, e6 > 0 FROM later
"""
