"""Reference SQL of the partner sales jobs, as plain SQL over the landed ``partner_lines`` table."""

# Every file's first line, its typed distinct rows with their verdict, and its outcome.
OUTCOMES_CTE = """
WITH files AS (SELECT file_name, max(CASE WHEN line_no = 0 THEN line END) AS header FROM partner_lines GROUP BY 1),
layouts AS (SELECT *, coalesce(regexp_full_match(lower(header),
  ' *periodo *\\| *empresa *\\| *app *\\| *producto *\\| *cantidad *\\| *precio *\\| *idtx *'), false) AS ok FROM files),
parts AS (SELECT l.file_name, string_split(l.line, '|') AS p FROM partner_lines l JOIN layouts f USING (file_name)
  WHERE f.ok AND l.line <> f.header),
texts AS (SELECT file_name, trim(p[1]) AS a, trim(p[2]) AS b, trim(p[3]) AS c, trim(p[4]) AS d, trim(p[5]) AS e,
  trim(p[6]) AS f, trim(p[7]) AS g FROM parts),
typed AS (SELECT file_name, CASE WHEN lower(a) <> 'null' THEN a END AS periodo,
  CASE WHEN lower(b) <> 'null' THEN b END AS empresa, CASE WHEN lower(c) <> 'null' THEN c END AS app,
  CASE WHEN lower(d) <> 'null' THEN d END AS producto,
  CASE WHEN regexp_full_match(e, '[+-]?[0-9]+') THEN TRY_CAST(e AS INTEGER) END AS cantidad,
  CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN TRY_CAST(f AS INTEGER) END AS precio,
  CASE WHEN lower(g) <> 'null' THEN g END AS idtx FROM texts),
collapsed AS (SELECT *, count(*) AS copies FROM typed GROUP BY ALL),
checked AS (SELECT *, periodo IS NULL OR empresa IS NULL OR app IS NULL OR producto IS NULL OR cantidad IS NULL
  OR precio IS NULL OR idtx IS NULL OR count(*) OVER (PARTITION BY file_name, periodo, idtx) > 1 AS bad FROM collapsed),
counts AS (SELECT file_name, ok, coalesce(sum(copies), 0)::BIGINT AS data_rows, count(copies) AS distinct_rows,
  count(*) FILTER (bad) AS failed_rows FROM layouts LEFT JOIN checked USING (file_name) GROUP BY 1, 2),
outcomes AS (SELECT *, CASE WHEN NOT ok THEN 'layout' WHEN data_rows NOT BETWEEN 1 AND 6000 THEN 'rows'
  WHEN failed_rows > 0 THEN 'error' ELSE 'loaded' END AS outcome FROM counts)
"""

SALES_LOAD_SQL = OUTCOMES_CTE + """
SELECT file_name, periodo, empresa, app, producto, cantidad, precio, idtx
FROM checked WHERE file_name IN (SELECT file_name FROM outcomes WHERE outcome = 'loaded')
"""

DELIVERY_CALENDAR_SQL = OUTCOMES_CTE + """,
named AS (SELECT *, regexp_extract(file_name, 'F[0-9]{4}') AS partner,
  strptime(regexp_extract(file_name, '[0-9]{8}'), '%Y%m%d')::DATE AS day FROM outcomes),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM named)
SELECT p.partner, d.day, coalesce(n.outcome, 'missing') AS outcome,
  CASE WHEN n.outcome <> 'layout' THEN data_rows END AS data_rows,
  CASE WHEN n.outcome IN ('error', 'loaded') THEN failed_rows END AS failed_rows,
  CASE WHEN n.outcome = 'loaded' THEN distinct_rows ELSE 0 END AS stored_rows
FROM (SELECT DISTINCT partner FROM named) p CROSS JOIN days d
LEFT JOIN named n ON n.partner = p.partner AND n.day = d.day
"""

# The same checks with columns found by the names in a file's first line.
ANY_LAYOUT_LOAD_SQL = """
WITH firsts AS (SELECT file_name, max(CASE WHEN line_no = 0 THEN line END) AS h FROM partner_lines GROUP BY 1),
named AS (SELECT *, CASE WHEN contains(h, '|') THEN '|' ELSE ';' END AS sep FROM firsts),
found AS (SELECT *, [CASE WHEN lower(trim(x)) IN ('periodo', 'empresa', 'app', 'producto', 'cantidad', 'precio', 'idtx', 'moneda') THEN lower(trim(x))
  WHEN lower(trim(x)) = 'socio' THEN 'empresa' WHEN lower(trim(x)) = 'unidades' THEN 'cantidad' WHEN lower(trim(x)) = 'folio' THEN 'idtx' END
  for x in string_split(h, sep)] AS names FROM named),
layouts AS (SELECT *, coalesce(list_aggregate(names, 'count'), 0) > 0 AS has_header, coalesce(list_aggregate(names, 'count'), 0) = 0
  OR (list_aggregate(names, 'count') = len(names) AND len(list_distinct(names)) = len(names)
    AND list_has_all(names, ['periodo', 'empresa', 'producto', 'cantidad', 'precio', 'idtx'])) AS ok FROM found),
fields AS (SELECT *, CASE WHEN has_header THEN names ELSE ['periodo', 'empresa', 'app', 'producto', 'cantidad', 'precio', 'idtx'] END AS f
  FROM layouts WHERE ok),
parts AS (SELECT l.file_name, f, string_split(l.line, sep) AS p FROM partner_lines l JOIN fields USING (file_name) WHERE NOT has_header OR l.line <> h),
texts AS (SELECT file_name, list_contains(f, 'app') AS has_app, """ + ", ".join(
    f"trim(p[nullif(list_position(f, '{c}'), 0)]) AS {c}_text" for c in ("periodo", "empresa", "app", "producto", "cantidad", "precio", "idtx", "moneda")) + """ FROM parts),
typed AS (SELECT file_name, has_app, """ + ", ".join(
    f"CASE WHEN lower({c}_text) <> 'null' THEN {c}_text END AS {c}" if c not in ("cantidad", "precio")
    else f"CASE WHEN regexp_full_match({c}_text, '[+-]?[0-9]+') THEN TRY_CAST({c}_text AS INTEGER) END AS {c}"
    for c in ("periodo", "empresa", "app", "producto", "cantidad", "precio", "idtx", "moneda")) + """ FROM texts),
collapsed AS (SELECT *, count(*) AS copies FROM typed GROUP BY ALL),
checked AS (SELECT *, periodo IS NULL OR empresa IS NULL OR (app IS NULL AND has_app) OR producto IS NULL OR cantidad IS NULL
  OR precio IS NULL OR idtx IS NULL OR count(*) OVER (PARTITION BY file_name, periodo, idtx) > 1 AS bad FROM collapsed),
good AS (SELECT file_name FROM checked GROUP BY 1 HAVING sum(copies) BETWEEN 1 AND 6000 AND NOT bool_or(bad))
SELECT file_name, periodo, empresa, app, producto, cantidad, precio, idtx, moneda FROM checked JOIN good USING (file_name)
"""
