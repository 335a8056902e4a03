"""Reference SQL of the document and post jobs (DuckDB dialect)."""

SECTIONS_SQL = """
WITH b AS (SELECT doc_path,
  min(line_no) FILTER (WHERE starts_with(text, 'Group code list')) AS s,
  min(line_no) FILTER (WHERE starts_with(text, 'Measures and remarks')) AS e
  FROM catalog_doc_lines GROUP BY 1)
SELECT l.doc_path, l.line_no, l.text FROM catalog_doc_lines l JOIN b USING (doc_path)
WHERE l.line_no >= b.s AND l.line_no < b.e
"""

EXTRACT_SQL = "WITH sec AS (" + SECTIONS_SQL + """),
k AS (SELECT doc_path, line_no, text FROM sec WHERE trim(text) <> '' AND upper(text) <> 'NORVALE GOODS REGISTRY'),
p AS (SELECT doc_path, line_no,
  CASE WHEN strpos(text, ' ') > 0 THEN substr(text, 1, strpos(text, ' ') - 1) ELSE text END AS codigo,
  CASE WHEN strpos(text, ' ') > 0 THEN trim(substr(text, strpos(text, ' ') + 1)) ELSE '' END AS grupo FROM k)
SELECT * FROM p WHERE regexp_full_match(codigo, '[A-Z]')
"""

LINE_LENGTHS_SQL = """
SELECT doc_path, line_no, length(text) AS length, length(trim(text)) AS trimmed_length, text FROM catalog_doc_lines
"""

HASHTAGS_SQL = """
WITH p AS (
  SELECT file_name, line_no, TRY_CAST(json_extract_string(line, '$.id') AS BIGINT) AS post_id,
    TRY_CAST(json_extract_string(line, '$.created_at') AS TIMESTAMPTZ) AS created_at,
    json_extract_string(line, '$.text') AS text
  FROM post_json WHERE json_valid(line) AND starts_with(trim(line), '{')),
t AS (SELECT file_name, line_no, post_id, created_at, unnest(string_split(text, ' ')) AS tag,
        unnest(range(0, len(string_split(text, ' ')))) AS pos
      FROM p WHERE text IS NOT NULL)
SELECT file_name, line_no, pos::INT AS pos, post_id, created_at, tag FROM t WHERE starts_with(tag, '#')
"""

FLATTEN_SQL = """
WITH p AS (SELECT file_name, line_no, line FROM post_json WHERE json_valid(line) AND starts_with(trim(line), '{'))
SELECT file_name, line_no, json_extract_string(line, '$.user.screen_name') AS user_name,
  TRY_CAST(json_extract_string(line, '$.retweet_count') AS INT) AS retweet_count,
  TRY_CAST(json_extract_string(line, '$.user.followers_count') AS INT) AS followers_count,
  json_extract_string(line, '$.source') AS source,
  TRY_CAST(json_extract_string(line, '$.coordinates.lat') AS DOUBLE) AS latitude,
  TRY_CAST(json_extract_string(line, '$.coordinates.lon') AS DOUBLE) AS longitude,
  coalesce(json_array_length(json_extract(line, '$.entities.user_mentions')), 0)::INT AS mentioned_count,
  json_extract_string(line, '$.id') AS post_id, json_extract_string(line, '$.text') AS post_text,
  TRY_CAST(json_extract_string(line, '$.created_at') AS TIMESTAMPTZ) AS created_at
FROM p WHERE json_extract(line, '$.retweeted_status') IS NULL OR json_type(json_extract(line, '$.retweeted_status')) = 'NULL'
"""

GROUP_CHANGES_SQL = "WITH codes AS (" + EXTRACT_SQL + """),
firsts AS (SELECT doc_path, codigo, arg_min(grupo, line_no) AS grupo FROM codes GROUP BY 1, 2),
steps AS (SELECT * FROM (SELECT doc_path, lag(doc_path) OVER (PARTITION BY regexp_extract(doc_path, '^(.*)/', 1) ORDER BY doc_path) AS previous_doc
  FROM (SELECT DISTINCT doc_path FROM codes)) WHERE previous_doc IS NOT NULL),
old AS (SELECT s.doc_path, f.codigo, f.grupo FROM steps s JOIN firsts f ON f.doc_path = s.previous_doc),
new AS (SELECT f.* FROM firsts f JOIN steps USING (doc_path)),
both_sides AS (SELECT coalesce(o.doc_path, n.doc_path) AS doc_path, coalesce(o.codigo, n.codigo) AS codigo, o.grupo AS old_grupo, n.grupo AS new_grupo,
  CASE WHEN o.codigo IS NULL THEN 'added' WHEN n.codigo IS NULL THEN 'removed' WHEN o.grupo IS DISTINCT FROM n.grupo THEN 'relabelled' END AS change
  FROM old o FULL JOIN new n ON o.doc_path = n.doc_path AND o.codigo = n.codigo)
SELECT doc_path, codigo, previous_doc, change, old_grupo, new_grupo FROM both_sides JOIN steps USING (doc_path) WHERE change IS NOT NULL
"""
