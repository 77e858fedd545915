"""Expected-result SQL for the drop-folder jobs, for checking them in DuckDB.

Over a view ``landing_files`` (and ``file_log``, ``schools``), with DuckDB's JSON
functions. They state readability, row counts and school names; cells holding
numbers are not compared here, since DuckDB rewrites number literals.
"""

# Readable json-named files and the elements of their rows, with cells 1 and 6.
SNAPSHOT_ROWS_PRELUDE = """
WITH named AS (
  SELECT file_name, last_write_time, content FROM landing_files WHERE contains(lower(file_name), '.json')
),
parsed AS (
  SELECT file_name, last_write_time,
         CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' ELSE false END AS parse_ok,
         CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT'
              THEN json_extract(content, '$.rows') END AS rows
  FROM named
),
elements AS (
  SELECT file_name, last_write_time, i AS position, json_extract(rows, '$[' || i || ']') AS e
  FROM (SELECT file_name, last_write_time, rows,
               unnest(range(CAST(CASE WHEN json_type(rows) = 'ARRAY' THEN json_array_length(rows) ELSE 0 END AS BIGINT))) AS i
        FROM parsed WHERE parse_ok)
),
pages AS (
  SELECT file_name, last_write_time, position,
         CASE WHEN json_type(e) = 'ARRAY' AND json_type(json_extract(e, '$[1]')) NOT IN ('NULL', 'OBJECT', 'ARRAY')
              THEN json_extract_string(e, '$[1]') END AS school_name,
         CASE WHEN json_type(e) = 'ARRAY' AND json_type(json_extract(e, '$[6]')) NOT IN ('NULL', 'OBJECT', 'ARRAY')
              THEN json_extract_string(e, '$[6]') END AS reviews_html
  FROM elements
),
dim AS (
  SELECT upper(rtrim(school_name, ' ')) AS name_key, min(school_id) AS school_id
  FROM schools WHERE school_name IS NOT NULL GROUP BY 1
)
"""

READ_SNAPSHOTS_SQL = SNAPSHOT_ROWS_PRELUDE + """
SELECT file_name, parse_ok,
       CASE WHEN NOT parse_ok THEN NULL
            WHEN json_type(rows) = 'ARRAY' THEN json_array_length(rows) ELSE 0 END AS row_count
FROM parsed
"""

CORRUPT_FILES_SQL = """
SELECT file_name, size_bytes, CASE WHEN trim(content, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty'
                                   ELSE 'invalid' END AS reason
FROM landing_files
WHERE contains(lower(file_name), '.json')
  AND NOT (CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' ELSE false END)
"""

NAMED_STAGE_ROWS_SQL = SNAPSHOT_ROWS_PRELUDE + """
SELECT file_name, position, school_name, reviews_html FROM pages WHERE school_name IS NOT NULL
"""

RESOLVE_SCHOOL_IDS_SQL = SNAPSHOT_ROWS_PRELUDE + """
SELECT p.file_name, p.position, p.school_name, d.school_id
FROM pages p LEFT JOIN dim d ON d.name_key = upper(rtrim(p.school_name, ' '))
WHERE p.school_name IS NOT NULL
"""

SCHOOL_NAME_VARIANTS_SQL = SNAPSHOT_ROWS_PRELUDE + """,
spell AS (
  SELECT school_name, upper(rtrim(school_name, ' ')) AS name_key, count(*) AS pages
  FROM pages WHERE school_name IS NOT NULL GROUP BY school_name
)
SELECT s.school_name, s.name_key, d.school_id, s.pages,
       count(*) OVER (PARTITION BY s.name_key) AS spellings
FROM spell s LEFT JOIN dim d ON d.name_key = s.name_key
"""

# Pages of files with no ledger row of their name, in arrival order.
_NEW_PAGES = """,
new_pages AS (
  SELECT p.*, dense_rank() OVER (ORDER BY p.last_write_time, p.file_name) AS file_rank
  FROM pages p WHERE NOT EXISTS (SELECT 1 FROM file_log f WHERE f.file_name = p.file_name)
),
firsts AS (
  SELECT upper(rtrim(school_name, ' ')) AS name_key,
         arg_min(school_name, file_rank * 1000000 + position) AS school_name,
         min(file_rank * 1000000 + position) AS first_seen
  FROM new_pages WHERE school_name IS NOT NULL GROUP BY 1
)
"""

CONFORM_TABLE_SQL = SNAPSHOT_ROWS_PRELUDE + _NEW_PAGES + """
SELECT f.school_name,
       CASE WHEN length(f.school_name) > 100 THEN 'too_long'
            WHEN d.name_key IS NOT NULL THEN 'exists' ELSE 'new' END AS verdict
FROM firsts f LEFT JOIN dim d ON d.name_key = f.name_key
"""

UPSERT_SCHOOLS_SQL = SNAPSHOT_ROWS_PRELUDE + _NEW_PAGES.replace(
    "FROM new_pages WHERE school_name IS NOT NULL GROUP BY 1",
    "FROM new_pages WHERE school_name IS NOT NULL AND length(school_name) <= 100 GROUP BY 1") + """
SELECT (SELECT coalesce(max(school_id), 0) FROM schools) + row_number() OVER (ORDER BY first_seen) AS school_id,
       school_name
FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.name_key = f.name_key)
"""
