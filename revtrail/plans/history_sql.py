"""Expected-result SQL for the jobs over the whole history, for checking them in DuckDB."""

ENABLED_PRELUDE = """
WITH hist AS (SELECT * FROM reviews_log WHERE file_log_id IN (SELECT file_log_id FROM file_log WHERE enabled = 1)),
school_last AS (SELECT school_id, max(file_log_id) AS last FROM hist GROUP BY school_id),
spans AS (
  SELECT school_id, review_id, min(file_log_id) AS first_file, max(file_log_id) AS last_file,
         max(file_log_id) < (SELECT last FROM school_last s WHERE s.school_id = hist.school_id) AS lost
  FROM hist GROUP BY school_id, review_id
),
texts AS (
  SELECT DISTINCT s.*, f.review AS first_text, l.review AS last_text FROM spans s
  JOIN hist f ON (f.school_id, f.review_id, f.file_log_id) = (s.school_id, s.review_id, s.first_file)
  JOIN hist l ON (l.school_id, l.review_id, l.file_log_id) = (s.school_id, s.review_id, s.last_file)
)
"""

RENAMED_SCHOOLS_SQL = ENABLED_PRELUDE + """
, ids AS (SELECT DISTINCT school_id, review_id FROM hist),
known AS (SELECT school_id, min(file_log_id) AS first, max(file_log_id) AS last, count(DISTINCT review_id) AS n FROM hist GROUP BY school_id),
pairs AS (
  SELECT a.school_id, b.school_id AS other_school_id, a.last, b.first, a.n, b.n AS other_n,
         (SELECT count(*) FROM ids x JOIN ids y USING (review_id) WHERE x.school_id = a.school_id AND y.school_id = b.school_id) AS shared
  FROM known a JOIN known b ON (a.first, a.school_id) < (b.first, b.school_id)
)
SELECT school_id, other_school_id, shared, shared / n, shared / other_n,
       CASE WHEN shared / n < 0.5 AND shared / other_n < 0.5 THEN 'cross_listed' WHEN last < first THEN 'renamed' ELSE 'duplicate' END
FROM pairs WHERE shared > 0
"""

LOST_REVIEW_WORDS_SQL = ENABLED_PRELUDE + """
, words AS (
  SELECT lost, unnest(list_distinct(list_transform(regexp_extract_all(last_text, '\\p{L}+'), lambda w: lower(w)))) AS word
  FROM texts WHERE last_text IS NOT NULL
),
counts AS (SELECT word, count(*) FILTER (lost) AS a, count(*) FILTER (NOT lost) AS b FROM words GROUP BY word),
totals AS (SELECT count(*) FILTER (lost) AS all_a, count(*) FILTER (NOT lost) AS all_b FROM texts WHERE last_text IS NOT NULL)
SELECT word, a, b, ln((a + 0.5) / (all_a - a + 0.5)) - ln((b + 0.5) / (all_b - b + 0.5)) FROM counts, totals
"""

# Every lost review is held against every later one of its school, without an index.
REPOSTED_REVIEWS_SQL = ENABLED_PRELUDE + """
, worded AS (
  SELECT *, list_transform(regexp_extract_all(first_text, '[\\p{L}\\p{Nd}]+'), lambda w: lower(w)) AS f,
         list_transform(regexp_extract_all(last_text, '[\\p{L}\\p{Nd}]+'), lambda w: lower(w)) AS l FROM texts
),
sets AS (
  SELECT school_id, review_id, first_file, last_file, lost,
         list_distinct(list_transform(range(1, len(f) - 1), lambda k: f[k:k + 2])) AS new,
         list_distinct(list_transform(range(1, len(l) - 1), lambda k: l[k:k + 2])) AS old FROM worded
),
pairs AS (
  SELECT a.school_id, a.review_id, b.review_id AS reposted_as, len(list_intersect(a.old, b.new)) AS common, len(a.old) + len(b.new) AS total
  FROM sets a JOIN sets b ON b.school_id = a.school_id AND b.first_file > a.last_file WHERE a.lost
),
best AS (
  SELECT *, common / (total - common) AS similarity FROM pairs WHERE common > 0 AND common / (total - common) >= 0.7
  QUALIFY row_number() OVER (PARTITION BY school_id, review_id ORDER BY common / (total - common) DESC, reposted_as) = 1
)
SELECT s.school_id, s.review_id, s.last_file, b.reposted_as, b.similarity
FROM spans s LEFT JOIN best b ON b.school_id = s.school_id AND b.review_id = s.review_id WHERE s.lost
"""
