"""Reference SQL of the daily sales jobs, as plain SQL over the landed ``txn_lines`` table.

These statements state what the jobs return in ordinary SQL (DuckDB dialect)
and serve as an independent check of the DataFrame implementations.
"""

# Conformed sales rows: header copies dropped, split on '|', trimmed, null
# tokens as NULL, integers where the text is a 32-bit integer.
CONFORMED_CTE = """
WITH hdr AS (SELECT file_name, line AS header FROM txn_lines WHERE line_no = 0),
raw AS (
  SELECT t.file_name, t.line_no, string_split(t.line, '|') AS p
  FROM txn_lines t LEFT JOIN hdr h ON t.file_name = h.file_name
  WHERE h.header IS NULL OR t.line <> h.header),
raw_fields AS (
  SELECT file_name, line_no, p[1] AS periodo, p[2] AS empresa, p[3] AS app, p[4] AS producto,
         p[5] AS cantidad, p[6] AS precio, p[7] AS idtx FROM raw),
cleaned AS (
  SELECT file_name, line_no,
    CASE WHEN lower(trim(periodo)) = 'null' THEN NULL ELSE trim(periodo) END AS periodo,
    CASE WHEN lower(trim(empresa)) = 'null' THEN NULL ELSE trim(empresa) END AS empresa,
    CASE WHEN lower(trim(app)) = 'null' THEN NULL ELSE trim(app) END AS app,
    CASE WHEN lower(trim(producto)) = 'null' THEN NULL ELSE trim(producto) END AS producto,
    CASE WHEN lower(trim(cantidad)) = 'null' THEN NULL ELSE trim(cantidad) END AS cantidad_txt,
    CASE WHEN lower(trim(precio)) = 'null' THEN NULL ELSE trim(precio) END AS precio_txt,
    CASE WHEN lower(trim(idtx)) = 'null' THEN NULL ELSE trim(idtx) END AS idtx
  FROM raw_fields),
conformed AS (
  SELECT file_name, line_no, periodo, empresa, app, producto,
    CASE WHEN regexp_full_match(cantidad_txt, '[+-]?[0-9]+') THEN TRY_CAST(cantidad_txt AS INTEGER) END AS cantidad,
    CASE WHEN regexp_full_match(precio_txt, '[+-]?[0-9]+') THEN TRY_CAST(precio_txt AS INTEGER) END AS precio,
    idtx
  FROM cleaned)
"""

RAW_FIELDS_SQL = CONFORMED_CTE + "SELECT * FROM raw_fields"

CONFORM_SQL = CONFORMED_CTE + "SELECT * FROM conformed"

FILE_ROW_COUNTS_SQL = CONFORMED_CTE + """
SELECT f.file_name, count(c.line_no) AS data_rows, count(c.line_no) BETWEEN 1 AND 6000 AS in_range
FROM (SELECT DISTINCT file_name FROM txn_lines) f LEFT JOIN conformed c ON c.file_name = f.file_name
GROUP BY f.file_name
"""

# Rows of each daily load after collapsing repeated lines, with every rule's verdict.
LOAD_CHECKS_CTE = CONFORMED_CTE + """,
collapsed AS (
  SELECT file_name, periodo, empresa, app, producto, cantidad, precio, idtx, min(line_no) AS line_no
  FROM conformed GROUP BY ALL),
checked AS (
  SELECT c.*,
    NOT coalesce(regexp_full_match(periodo, '20[0-9]{6}'), true) AS f1,
    NOT coalesce(regexp_full_match(empresa, 'E[0-9]{4}'), true) AS f2,
    app IS NULL AS f3, producto IS NULL AS f4, cantidad IS NULL AS f5, precio IS NULL AS f6, idtx IS NULL AS f7,
    (periodo IS NOT NULL AND idtx IS NOT NULL
     AND count(*) OVER (PARTITION BY file_name, periodo, idtx) > 1) AS f8
  FROM collapsed c),
kept AS (SELECT * FROM checked WHERE NOT (f1 OR f2 OR f3 OR f4 OR f5 OR f6 OR f7 OR f8)),
guard AS (SELECT file_name, count(*) AS kept_rows, count(DISTINCT periodo) AS periodo_values FROM kept GROUP BY 1)
"""

QUARANTINE_SQL = LOAD_CHECKS_CTE + """
SELECT file_name, line_no, periodo, empresa, app, producto, cantidad, precio, idtx, r.id AS dq_dq_id,
  r.col AS dq_error_columnname, r.code AS dq_error_code, 'WARNING_EXCLUDE' AS dq_error_notification
FROM checked,
  (VALUES (1, 'periodo', 1041), (2, 'empresa', 1041), (3, 'app', 1023), (4, 'producto', 1023),
          (5, 'cantidad', 1023), (6, 'precio', 1023), (7, 'idtx', 1023), (8, 'periodo', 1018)) r(id, col, code)
WHERE (r.id = 1 AND f1) OR (r.id = 2 AND f2) OR (r.id = 3 AND f3) OR (r.id = 4 AND f4) OR (r.id = 5 AND f5)
   OR (r.id = 6 AND f6) OR (r.id = 7 AND f7) OR (r.id = 8 AND f8)
"""

ONE_VALUE_GUARD_SQL = LOAD_CHECKS_CTE + """
SELECT f.file_name, coalesce(g.kept_rows, 0) AS kept_rows, coalesce(g.periodo_values, 0) AS periodo_values,
  CASE WHEN g.periodo_values > 1 THEN 1015 END AS error_code
FROM (SELECT DISTINCT file_name FROM txn_lines) f LEFT JOIN guard g USING (file_name)
"""

# The load log: per delivered file, lines read, distinct rows, rows kept,
# days held and the outcome (refused with 1015 when several days are kept).
LOAD_LOG_SQL = LOAD_CHECKS_CTE + """
SELECT f.file_name, coalesce(s.data_rows, 0) AS data_rows, coalesce(d.distinct_rows, 0) AS distinct_rows,
  coalesce(g.kept_rows, 0) AS kept_rows, coalesce(g.periodo_values, 0) AS periodo_values,
  CASE WHEN g.periodo_values > 1 THEN 1015 END AS error_code,
  CASE WHEN g.periodo_values > 1 THEN '1015' ELSE 'applied' END AS outcome
FROM (SELECT DISTINCT file_name FROM txn_lines) f
LEFT JOIN (SELECT file_name, count(*) AS data_rows FROM conformed GROUP BY 1) s USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS distinct_rows FROM collapsed GROUP BY 1) d USING (file_name)
LEFT JOIN guard g USING (file_name)
"""

# Replaying the per-file loads in file name order: each (periodo, empresa)
# keeps the rows of the last successful load that held it.
PARTITION_REPLACE_SQL = LOAD_CHECKS_CTE + """,
ok AS (SELECT k.* FROM kept k JOIN guard g USING (file_name) WHERE g.periodo_values <= 1),
last AS (SELECT *, max(file_name) OVER (PARTITION BY periodo, empresa) AS last_file FROM ok)
SELECT periodo, empresa, app, producto, cantidad, precio, idtx FROM last WHERE file_name = last_file
"""

DAILY_COMPANY_TOTALS_SQL = "WITH t AS (" + PARTITION_REPLACE_SQL + """)
SELECT periodo, empresa, count(*) AS lines, sum(cantidad::BIGINT) AS units,
  sum(cantidad::BIGINT * precio::BIGINT) AS amount FROM t GROUP BY 1, 2
"""

PARTITION_APPEND_SQL = LOAD_CHECKS_CTE + """
SELECT periodo, empresa, app, producto, cantidad, precio, idtx FROM kept
"""

PARTITIONED_MASTER_SQL = LOAD_CHECKS_CTE + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY periodo, idtx ORDER BY file_name DESC) AS rn FROM kept)
SELECT periodo, empresa, app, producto, cantidad, precio, idtx FROM ranked WHERE rn = 1
"""

PK_DUPLICATES_SQL = CONFORMED_CTE + """,
collapsed AS (
  SELECT file_name, periodo, empresa, app, producto, cantidad, precio, idtx, min(line_no) AS line_no
  FROM conformed GROUP BY ALL),
g AS (SELECT *, count(*) OVER (PARTITION BY file_name, periodo, idtx) AS group_rows FROM collapsed
      WHERE periodo IS NOT NULL AND idtx IS NOT NULL)
SELECT file_name, line_no, periodo, idtx, group_rows FROM g WHERE group_rows > 1
"""

LATE_ROWS_SQL = CONFORMED_CTE + """,
d AS (SELECT file_name, line_no, periodo,
        strptime(regexp_extract(file_name, '^txn_([0-9]{8})', 1), '%Y%m%d')::DATE AS file_date,
        CASE WHEN regexp_full_match(periodo, '[0-9]{8}') THEN try_strptime(periodo, '%Y%m%d')::DATE END AS day
      FROM conformed)
SELECT file_name, line_no, periodo, file_date, (file_date - day)::INTEGER AS days_late FROM d WHERE day < file_date
"""

FK_ORPHANS_SQL = CONFORMED_CTE + """
SELECT file_name, line_no, producto, 1024 AS dq_error_code FROM conformed c
WHERE producto IS NULL
   OR NOT EXISTS (SELECT 1 FROM product_master m WHERE m.mdm_statusreg = 1 AND m.product_code = c.producto)
"""

CONDITIONAL_COUNTS_SQL = CONFORMED_CTE + """
SELECT empresa, count(*) AS lines, count(*) FILTER (WHERE cantidad < 0) AS returns,
  count(*) FILTER (WHERE precio IS NULL) AS missing_price, coalesce(bool_or(producto = 'P000000001'), false) AS sells_hot
FROM conformed GROUP BY empresa
"""

STRICT_TYPES_SQL = CONFORMED_CTE + """
SELECT f.file_name, coalesce(b.bad, 0) AS bad_values, CASE WHEN coalesce(b.bad, 0) > 0 THEN 1013 END AS error_code
FROM (SELECT DISTINCT file_name FROM txn_lines) f LEFT JOIN (
  SELECT file_name,
    sum((cantidad_txt IS NOT NULL AND NOT (regexp_full_match(cantidad_txt, '[+-]?[0-9]+')
         AND TRY_CAST(cantidad_txt AS INTEGER) IS NOT NULL))::INT
      + (precio_txt IS NOT NULL AND NOT (regexp_full_match(precio_txt, '[+-]?[0-9]+')
         AND TRY_CAST(precio_txt AS INTEGER) IS NOT NULL))::INT) AS bad
  FROM cleaned GROUP BY 1) b USING (file_name)
"""

CUSTOM_RULES_SQL = CONFORMED_CTE + """,
feb AS (SELECT * FROM conformed WHERE file_name LIKE 'txn_202402%' AND file_name NOT LIKE '%\\_r1.txt' ESCAPE '\\'),
c AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE NOT coalesce(cantidad > 0, false)) AS e1,
  count(*) FILTER (WHERE NOT coalesce(precio BETWEEN 1 AND 10000, false)) AS e2,
  count(*) FILTER (WHERE NOT coalesce(app IN ('web', 'mobile', 'store', 'phone', 'kiosk'), false)) AS e3,
  CASE WHEN coalesce(sum(cantidad) > 0 AND count(DISTINCT empresa) >= 2, false) THEN 0 ELSE 1 END AS e4 FROM feb)
SELECT 1 AS dq_id, 1 AS dq_error_code, n AS rows_total, n - e1 AS rows_ok, e1 AS rows_error,
  e1 > n * 0.02 AS is_error FROM c
UNION ALL SELECT 2, 2, n, n - e2, e2, e2 > 100 FROM c
UNION ALL SELECT 3, 3, n, n - e3, e3, e3 > 50 OR e3 > n * 0.001 FROM c
UNION ALL SELECT 4, 4, 1, 1 - e4, e4, e4 > 0 FROM c
"""

SEVERITY_TWO_PHASE_SQL = CONFORMED_CTE + """,
feb AS (SELECT file_name, periodo, empresa, app, producto, cantidad, precio, idtx FROM conformed
        WHERE file_name LIKE 'txn_202402%' AND file_name NOT LIKE '%\\_r1.txt' ESCAPE '\\' GROUP BY ALL),
p1 AS (SELECT *, NOT coalesce(cantidad BETWEEN 1 AND 100, true) AS f1,
  periodo IS NOT NULL AND idtx IS NOT NULL AND count(*) OVER (PARTITION BY periodo, idtx) > 1 AS f2 FROM feb),
p2 AS (SELECT *, NOT coalesce(regexp_full_match(producto, 'P[0-9]{9}'), true) AS f3, precio IS NULL AS f4,
  NOT coalesce(regexp_full_match(empresa, 'E[0-9]{4}'), true) AS f5 FROM p1 WHERE NOT (f1 OR f2)),
c1 AS (SELECT count(*) AS n, count(*) FILTER (f1) AS e1, count(*) FILTER (f2) AS e2 FROM p1),
c2 AS (SELECT count(*) AS n, count(*) FILTER (f3) AS e3, count(*) FILTER (f4) AS e4, count(*) FILTER (f5) AS e5 FROM p2)
SELECT 1 AS dq_id, 1021 AS dq_error_code, 'WARNING_EXCLUDE' AS dq_notification, n AS rows_total, n - e1 AS rows_ok,
  e1 AS rows_error FROM c1
UNION ALL SELECT 2, 1018, 'WARNING_EXCLUDE', n, n - e2, e2 FROM c1
UNION ALL SELECT 3, 1041, 'WARNING', n, n - e3, e3 FROM c2
UNION ALL SELECT 4, 1023, 'ERROR', n, n - e4, e4 FROM c2
UNION ALL SELECT 5, 1041, 'WARNING', n, n - e5, e5 FROM c2
"""

DISTINCT_ROWS_SQL = CONFORMED_CTE + """
SELECT file_name, periodo, empresa, app, producto, cantidad, precio, idtx, count(*) AS copies FROM conformed GROUP BY ALL
"""

DISTINCT_PRODUCTS_SQL = CONFORMED_CTE + """
SELECT periodo, count(DISTINCT producto) AS products FROM conformed
WHERE file_name NOT LIKE '%\\_r1.txt' ESCAPE '\\' AND periodo IS NOT NULL GROUP BY 1
"""

FILTER_PREDICATES_SQL = CONFORMED_CTE + """
SELECT * FROM conformed WHERE periodo BETWEEN '20240301' AND '20240307' AND app IS NOT NULL
  AND app NOT IN ('phone', 'kiosk') AND cantidad IS NOT NULL AND (precio > 100 OR producto = 'P000000001')
"""

UNION_DELIVERIES_SQL = CONFORMED_CTE + """,
r AS (SELECT DISTINCT file_name FROM txn_lines WHERE file_name LIKE '%\\_r1.txt' ESCAPE '\\')
SELECT c.file_name, c.line_no, CASE WHEN c.file_name LIKE '%\\_r1.txt' ESCAPE '\\' THEN 'redelivery' ELSE 'original' END
  AS delivery, periodo, empresa, app, producto, cantidad, precio, idtx
FROM conformed c WHERE c.file_name IN (SELECT file_name FROM r)
  OR c.file_name IN (SELECT replace(file_name, '_r1.txt', '.txt') FROM r)
"""

KNOWN_UNKNOWN_PRODUCTS_SQL = CONFORMED_CTE + """
SELECT producto, producto IN (SELECT product_code FROM product_master) AS known, count(*) AS lines
FROM conformed WHERE producto IS NOT NULL GROUP BY 1
"""

FILE_FOR_DATE_SQL = CONFORMED_CTE + "SELECT * FROM conformed WHERE file_name = 'txn_20240214_E0000.txt'"

GLOBAL_TOTALS_SQL = "WITH t AS (" + PARTITION_REPLACE_SQL + """)
SELECT count(*) AS rows, sum(cantidad::BIGINT) AS units, sum(cantidad::BIGINT * precio::BIGINT) AS amount,
  count(DISTINCT periodo) AS days, count(DISTINCT empresa) AS companies FROM t
"""

PARTITION_REPORT_SQL = "WITH t AS (" + PARTITION_REPLACE_SQL + """)
SELECT periodo, empresa, app, count(*) AS rows FROM t GROUP BY ALL
"""

CHANGE_TRACE_SQL = LOAD_CHECKS_CTE + """,
h AS (SELECT *, lag(empresa) OVER w AS p_empresa, lag(app) OVER w AS p_app, lag(producto) OVER w AS p_producto,
        lag(cantidad) OVER w AS p_cantidad, lag(precio) OVER w AS p_precio, row_number() OVER w AS rn
      FROM kept WINDOW w AS (PARTITION BY periodo, idtx ORDER BY file_name)),
cells AS (
  SELECT file_name, periodo, idtx, 'empresa' AS c, p_empresa AS o, empresa AS n FROM h WHERE rn > 1
  UNION ALL SELECT file_name, periodo, idtx, 'app', p_app, app FROM h WHERE rn > 1
  UNION ALL SELECT file_name, periodo, idtx, 'producto', p_producto, producto FROM h WHERE rn > 1
  UNION ALL SELECT file_name, periodo, idtx, 'cantidad', CAST(p_cantidad AS VARCHAR), CAST(cantidad AS VARCHAR)
    FROM h WHERE rn > 1
  UNION ALL SELECT file_name, periodo, idtx, 'precio', CAST(p_precio AS VARCHAR), CAST(precio AS VARCHAR)
    FROM h WHERE rn > 1)
SELECT file_name, periodo, idtx, c AS mdm_columnname, o AS mdm_oldvalue, n AS mdm_newvalue FROM cells
WHERE o IS DISTINCT FROM n
"""

CHANGED_PARTITIONS_SQL = LOAD_CHECKS_CTE + """,
h AS (SELECT *, lag(empresa) OVER w AS p_empresa, lag(app) OVER w AS p_app, lag(producto) OVER w AS p_producto,
        lag(cantidad) OVER w AS p_cantidad, lag(precio) OVER w AS p_precio, row_number() OVER w AS rn
      FROM kept WINDOW w AS (PARTITION BY periodo, idtx ORDER BY file_name)),
events AS (
  SELECT file_name, periodo, empresa, app, CASE WHEN rn = 1 THEN 'inserted' WHEN (empresa, app) <> (p_empresa, p_app)
    THEN 'moved_in' WHEN (producto, cantidad, precio) <> (p_producto, p_cantidad, p_precio) THEN 'updated' END AS what FROM h
  UNION ALL SELECT file_name, periodo, p_empresa, p_app, 'moved_out' FROM h WHERE rn > 1 AND (empresa, app) <> (p_empresa, p_app))
SELECT file_name, periodo, empresa, app, count(*) FILTER (what = 'inserted') AS inserted, count(*) FILTER (what = 'updated') AS updated,
  count(*) FILTER (what = 'moved_in') AS moved_in, count(*) FILTER (what = 'moved_out') AS moved_out
FROM events WHERE what IS NOT NULL GROUP BY 1, 2, 3, 4
"""

MONTH_OVERWRITE_SQL = CONFORMED_CTE + """,
m AS (SELECT substr(file_name, 5, 6) AS load_month, periodo, empresa, app, producto, cantidad, precio, idtx
      FROM conformed WHERE file_name NOT LIKE '%\\_r1.txt' ESCAPE '\\' AND substr(file_name, 5, 6) IN
      ('202401', '202402', '202403') GROUP BY ALL),
c AS (SELECT *, NOT coalesce(regexp_full_match(periodo, '20[0-9]{6}'), true)
    OR NOT coalesce(regexp_full_match(empresa, 'E[0-9]{4}'), true)
    OR app IS NULL OR producto IS NULL OR cantidad IS NULL OR precio IS NULL OR idtx IS NULL
    OR (periodo IS NOT NULL AND idtx IS NOT NULL AND count(*) OVER (PARTITION BY load_month, periodo, idtx) > 1) AS bad
  FROM m)
SELECT load_month, periodo, empresa, app, producto, cantidad, precio, idtx FROM c WHERE NOT bad
"""

# A month's load fails if it has no files or holds rows of another month; later months are not loaded.
MONTH_BACKFILL_SQL = "WITH m AS (" + MONTH_OVERWRITE_SQL + """),
failed AS (SELECT load_month AS month FROM m WHERE substr(periodo, 1, 6) <> load_month
  UNION SELECT month FROM (VALUES ('202401'), ('202402'), ('202403')) v(month)
  WHERE month NOT IN (SELECT substr(file_name, 5, 6) FROM txn_lines WHERE file_name NOT LIKE '%\\_r1.txt' ESCAPE '\\'))
SELECT * FROM m WHERE load_month < coalesce((SELECT min(month) FROM failed), '999999')
"""

FK_EXCLUDE_LOAD_SQL = CONFORMED_CTE + """,
collapsed AS (
  SELECT file_name, periodo, empresa, app, producto, cantidad, precio, idtx FROM conformed
  WHERE file_name LIKE 'txn_20240315\\_%' ESCAPE '\\' GROUP BY ALL),
checked AS (SELECT *,
  NOT coalesce(regexp_full_match(periodo, '20[0-9]{6}'), true) OR NOT coalesce(regexp_full_match(empresa, 'E[0-9]{4}'), true)
  OR app IS NULL OR producto IS NULL OR cantidad IS NULL OR precio IS NULL OR idtx IS NULL
  OR (periodo IS NOT NULL AND idtx IS NOT NULL AND count(*) OVER (PARTITION BY file_name, periodo, idtx) > 1)
  OR producto IS NULL OR producto NOT IN (SELECT product_code FROM product_master WHERE mdm_statusreg = 1) AS bad
  FROM collapsed),
kept AS (SELECT * FROM checked WHERE NOT bad),
guard AS (SELECT file_name FROM kept GROUP BY 1 HAVING count(DISTINCT periodo) <= 1),
ok AS (SELECT * FROM kept WHERE file_name IN (SELECT file_name FROM guard)),
last AS (SELECT *, max(file_name) OVER (PARTITION BY periodo, empresa) AS last_file FROM ok)
SELECT periodo, empresa, app, producto, cantidad, precio, idtx FROM last WHERE file_name = last_file
"""

# Target: the daily table of the original files; each re-delivered file patches
# the quantities of its day when all its keys exist once in that day.
SELECTIVE_PARTITION_SQL = LOAD_CHECKS_CTE.replace(
    "FROM conformed GROUP BY ALL)", "FROM conformed WHERE file_name NOT LIKE '%\\_r1.txt' ESCAPE '\\' GROUP BY ALL)"
) + """,
ok AS (SELECT k.* FROM kept k JOIN guard g USING (file_name) WHERE g.periodo_values <= 1),
last AS (SELECT *, max(file_name) OVER (PARTITION BY periodo, empresa) AS last_file FROM ok),
target AS (SELECT periodo, empresa, app, producto, cantidad, precio, idtx FROM last WHERE file_name = last_file),
patch AS (SELECT file_name, periodo, idtx, cantidad, regexp_extract(file_name, '^txn_([0-9]{8})_', 1) AS part
  FROM conformed WHERE file_name LIKE '%\\_r1.txt' ESCAPE '\\'
  GROUP BY file_name, periodo, idtx, cantidad),
dup AS (SELECT DISTINCT file_name FROM patch WHERE periodo IS NOT NULL AND idtx IS NOT NULL
  GROUP BY file_name, periodo, idtx HAVING count(*) > 1),
unknown AS (SELECT DISTINCT p.file_name FROM patch p LEFT JOIN target t USING (periodo, idtx)
  WHERE t.idtx IS NULL OR p.periodo IS DISTINCT FROM p.part),
applied AS (SELECT * FROM patch WHERE file_name NOT IN (SELECT file_name FROM dup)
  AND file_name NOT IN (SELECT file_name FROM unknown)),
lastp AS (SELECT periodo, idtx, cantidad FROM (SELECT *, row_number() OVER (PARTITION BY periodo, idtx
  ORDER BY file_name DESC) AS rn FROM applied) WHERE rn = 1)
SELECT t.periodo, t.empresa, t.app, t.producto, CASE WHEN l.idtx IS NOT NULL THEN l.cantidad ELSE t.cantidad END
  AS cantidad, t.precio, t.idtx
FROM target t LEFT JOIN lastp l USING (periodo, idtx)
WHERE t.periodo IN (SELECT regexp_extract(file_name, '^txn_([0-9]{8})_', 1) FROM txn_lines
  WHERE file_name LIKE '%\\_r1.txt' ESCAPE '\\')
"""

# The fate of each line: only the first of equal lines is loaded, and a day's company is
# replaced by the next applied file that holds it.
LINE_FATES_SQL = LOAD_CHECKS_CTE + """,
first AS (SELECT *, f1 OR f2 OR f3 OR f4 OR f5 OR f6 OR f7 OR f8 AS bad FROM checked),
touched AS (SELECT DISTINCT file_name, periodo, empresa FROM kept JOIN guard USING (file_name) WHERE periodo_values <= 1),
following AS (SELECT *, lead(file_name) OVER (PARTITION BY periodo, empresa ORDER BY file_name) AS next_file FROM touched)
SELECT c.file_name, c.line_no, c.periodo, c.idtx,
  CASE WHEN f.file_name IS NULL THEN 'copy' WHEN f.bad THEN 'excluded' WHEN n.file_name IS NULL THEN 'failed'
       WHEN n.next_file IS NOT NULL THEN 'replaced' ELSE 'stored' END AS fate,
  CASE WHEN NOT f.bad THEN n.next_file END AS replaced_by
FROM conformed c LEFT JOIN first f ON f.file_name = c.file_name AND f.line_no = c.line_no
LEFT JOIN following n ON n.file_name = c.file_name AND n.periodo IS NOT DISTINCT FROM c.periodo
  AND n.empresa IS NOT DISTINCT FROM c.empresa
"""

QUALITY_SCORECARD_SQL = LOAD_CHECKS_CTE + """,
months AS (SELECT regexp_extract(file_name, 'E[0-9]{4}') AS company, substr(file_name, 5, 6) AS month, count(*) AS n,
  [count(*) FILTER (f1), count(*) FILTER (f2), count(*) FILTER (f3), count(*) FILTER (f4), count(*) FILTER (f5),
   count(*) FILTER (f6), count(*) FILTER (f7), count(*) FILTER (f8)] AS e FROM checked GROUP BY 1, 2),
scores AS (SELECT company, month, r.id AS dq_dq_id, n AS rows_total, e[r.id] AS rows_error, e[r.id] / n AS error_share
  FROM months, range(1, 9) r(id))
SELECT s.*, p.error_share AS previous_share FROM scores s LEFT JOIN scores p ON p.company = s.company
  AND p.dq_dq_id = s.dq_dq_id AND p.month = strftime(strptime(s.month, '%Y%m') - INTERVAL 1 MONTH, '%Y%m')
"""

FIELD_PROFILE_SQL = CONFORMED_CTE + """,
texts AS (SELECT r.i AS field_no, trim(p[r.i]) AS t FROM raw, range(1, 8) r(i)),
vals AS (SELECT field_no, CASE WHEN lower(t) <> 'null' THEN t END AS v FROM texts),
tops AS (SELECT field_no, v, count(*) AS n, row_number() OVER (PARTITION BY field_no ORDER BY count(*) DESC, v) AS rn
  FROM vals WHERE v IS NOT NULL GROUP BY 1, 2)
SELECT a.*, t.v AS top_value, coalesce(t.n, 0) AS top_rows FROM (
  SELECT field_no, ['periodo', 'empresa', 'app', 'producto', 'cantidad', 'precio', 'idtx'][field_no] AS field_name,
    count(*) AS rows, count(*) FILTER (v IS NULL) AS null_rows, count(*) FILTER (v = '') AS empty_rows,
    count(DISTINCT v) AS distinct_values, min(length(v)) AS min_length, max(length(v)) AS max_length,
    count(*) FILTER (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS int_rows,
    count(*) FILTER (regexp_full_match(v, '[0-9]{8}') AND try_strptime(v, '%Y%m%d') IS NOT NULL) AS date_rows
  FROM vals GROUP BY 1, 2) a LEFT JOIN tops t ON t.field_no = a.field_no AND t.rn = 1
"""
