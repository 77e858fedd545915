"""Expected-result SQL for the report and ledger jobs, for checking them in DuckDB.

Each constant states, over views named ``landing_files``, ``file_log``, ``schools``
and ``reviews_log``, what the job of the same name returns. The statements compare
snapshots with NOT EXISTS over id rows, independently of the engine's lag/lead
formulation, and use the pinned settings (report window ending 2026-07-01 00:00:00,
12 months; threshold 5124).
"""

# Eligible files, history in scope, distinct ids and the per-school snapshot sequence.
SNAPSHOT_PRELUDE = """
WITH elig AS (
  SELECT * FROM file_log
  WHERE enabled = 1
    AND received_time BETWEEN TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 12 MONTH
                          AND TIMESTAMP '2026-07-01 00:00:00'
),
scoped AS (SELECT r.* FROM reviews_log r WHERE r.file_log_id IN (SELECT file_log_id FROM elig)),
ids AS (SELECT DISTINCT school_id, file_log_id, review_id FROM scoped),
snap AS (
  SELECT school_id, file_log_id, count(*) AS total_reviews, count(DISTINCT review_id) AS n_ids
  FROM scoped GROUP BY school_id, file_log_id
),
seq AS (
  SELECT *, row_number() OVER (PARTITION BY school_id ORDER BY file_log_id) AS idx,
         count(*) OVER (PARTITION BY school_id) AS n_snapshots
  FROM snap
),
pairs AS (
  SELECT c.school_id, c.file_log_id, p.file_log_id AS prev_file_log_id, c.idx,
         c.n_ids, p.n_ids AS prev_n, c.total_reviews, p.total_reviews AS prev_total
  FROM seq c JOIN seq p ON p.school_id = c.school_id AND p.idx = c.idx - 1
),
added_all AS (
  SELECT pr.school_id, pr.file_log_id, pr.prev_file_log_id, c.review_id, pr.n_ids, pr.prev_n
  FROM pairs pr JOIN ids c ON c.school_id = pr.school_id AND c.file_log_id = pr.file_log_id
  WHERE NOT EXISTS (SELECT 1 FROM ids p WHERE p.school_id = pr.school_id
                    AND p.file_log_id = pr.prev_file_log_id AND p.review_id = c.review_id)
),
deleted_all AS (
  SELECT pr.school_id, pr.file_log_id, pr.prev_file_log_id, p.review_id, pr.n_ids, pr.prev_n
  FROM pairs pr JOIN ids p ON p.school_id = pr.school_id AND p.file_log_id = pr.prev_file_log_id
  WHERE NOT EXISTS (SELECT 1 FROM ids c WHERE c.school_id = pr.school_id
                    AND c.file_log_id = pr.file_log_id AND c.review_id = p.review_id)
),
drops AS (
  SELECT row_number() OVER (ORDER BY school_id, file_log_id) AS difference_id, school_id,
         prev_file_log_id AS first_file_log_id, file_log_id AS second_file_log_id,
         prev_n AS count_first_file, n_ids AS count_second_file
  FROM pairs WHERE n_ids < prev_n
)
"""

ELIGIBLE_SNAPSHOTS_SQL = SNAPSHOT_PRELUDE + "SELECT file_log_id, file_name, processed_date, received_time, status, enabled FROM elig"

REVIEWS_IN_SCOPE_SQL = SNAPSHOT_PRELUDE + "SELECT file_log_id, stage_id, school_id, review_id FROM scoped"

SNAPSHOT_COUNTS_SQL = SNAPSHOT_PRELUDE + "SELECT school_id, file_log_id, total_reviews FROM snap"

SNAPSHOT_PAIRS_SQL = SNAPSHOT_PRELUDE + """
SELECT s.school_id, s.file_log_id, s.total_reviews, p.file_log_id AS prev_file_log_id,
       p.total_reviews AS prev_total_reviews
FROM seq s LEFT JOIN seq p ON p.school_id = s.school_id AND p.idx = s.idx - 1
"""

LABEL_REPORT_SQL = SNAPSHOT_PRELUDE + """
SELECT s.school_id, sc.school_name, s.file_log_id, e.received_time, s.total_reviews
FROM snap s JOIN schools sc ON sc.school_id = s.school_id JOIN elig e ON e.file_log_id = s.file_log_id
"""

_REPORT_BODY = """,
lists AS (
  SELECT school_id, file_log_id,
         string_agg(CASE WHEN kind = 'a' THEN CAST(review_id AS VARCHAR) END, ', ' ORDER BY review_id) AS added,
         string_agg(CASE WHEN kind = 'd' THEN CAST(review_id AS VARCHAR) END, ', ' ORDER BY review_id) AS deleted
  FROM shown GROUP BY school_id, file_log_id
)
SELECT s.school_id, sc.school_name, s.file_log_id, e.received_time, s.total_reviews,
       l.added AS added_review_ids, l.deleted AS deleted_review_ids
FROM seq s
JOIN schools sc ON sc.school_id = s.school_id
JOIN elig e ON e.file_log_id = s.file_log_id
LEFT JOIN lists l ON l.school_id = s.school_id AND l.file_log_id = s.file_log_id
"""

_BASELINE_ROWS = """
  SELECT i.school_id, i.file_log_id, i.review_id, 'a' AS kind
  FROM ids i JOIN seq s ON s.school_id = i.school_id AND s.file_log_id = i.file_log_id WHERE s.idx = 1
"""

DIFFERENCES_REPORT_SQL = SNAPSHOT_PRELUDE + """,
shown AS (
""" + _BASELINE_ROWS + """
  UNION ALL SELECT school_id, file_log_id, review_id, 'a' FROM added_all WHERE n_ids >= prev_n
  UNION ALL SELECT school_id, file_log_id, review_id, 'd' FROM deleted_all WHERE n_ids < prev_n
)""" + _REPORT_BODY

FULL_DIFFERENCES_SQL = SNAPSHOT_PRELUDE + """,
shown AS (
""" + _BASELINE_ROWS + """
  UNION ALL SELECT school_id, file_log_id, review_id, 'a' FROM added_all
  UNION ALL SELECT school_id, file_log_id, review_id, 'd' FROM deleted_all
)""" + _REPORT_BODY

SCHOOL_REPORT_SQL = "SELECT * FROM (" + DIFFERENCES_REPORT_SQL + ") WHERE school_id = 1"

ORDERED_REPORT_SQL = ("SELECT *, row_number() OVER (ORDER BY school_id, file_log_id) AS position FROM ("
                      + DIFFERENCES_REPORT_SQL + ")")

ADDED_REVIEWS_SQL = SNAPSHOT_PRELUDE + """
SELECT school_id, file_log_id, review_id, prev_file_log_id FROM added_all WHERE n_ids >= prev_n
"""

DELETED_REVIEWS_SQL = SNAPSHOT_PRELUDE + """
SELECT school_id, file_log_id, review_id, prev_file_log_id FROM deleted_all WHERE n_ids < prev_n
"""

BASELINE_SNAPSHOTS_SQL = SNAPSHOT_PRELUDE + """
SELECT i.school_id, i.file_log_id, string_agg(CAST(i.review_id AS VARCHAR), ', ' ORDER BY i.review_id) AS added_review_ids
FROM ids i JOIN seq s ON s.school_id = i.school_id AND s.file_log_id = i.file_log_id
WHERE s.idx = 1 GROUP BY i.school_id, i.file_log_id
"""

COUNT_DROPS_SQL = SNAPSHOT_PRELUDE + """
SELECT difference_id, school_id, first_file_log_id, second_file_log_id, count_first_file, count_second_file FROM drops
"""

MISSING_REVIEWS_SQL = SNAPSHOT_PRELUDE + """
SELECT DISTINCT d.difference_id, d.school_id, p.review_id, r.review, r.rate_curriculum, r.rate_instructors,
       r.rate_job_assistance, r.rate_overall_experience
FROM drops d
JOIN ids p ON p.school_id = d.school_id AND p.file_log_id = d.first_file_log_id
JOIN scoped r ON r.school_id = p.school_id AND r.file_log_id = p.file_log_id AND r.review_id = p.review_id
WHERE NOT EXISTS (SELECT 1 FROM ids c WHERE c.school_id = d.school_id
                  AND c.file_log_id = d.second_file_log_id AND c.review_id = p.review_id)
"""

REVIEW_CHANGES_SQL = SNAPSHOT_PRELUDE + """
SELECT school_id, file_log_id, prev_file_log_id, review_id, 'added' AS change FROM added_all
UNION ALL
SELECT school_id, file_log_id, prev_file_log_id, review_id, 'deleted' FROM deleted_all
"""

GATED_CHANGES_AUDIT_SQL = SNAPSHOT_PRELUDE + """
SELECT pr.school_id, pr.file_log_id, pr.prev_file_log_id,
  CASE WHEN pr.n_ids < pr.prev_n THEN (SELECT count(*) FROM added_all a WHERE a.school_id = pr.school_id
       AND a.file_log_id = pr.file_log_id) ELSE 0 END AS hidden_added,
  CASE WHEN pr.n_ids >= pr.prev_n THEN (SELECT count(*) FROM deleted_all d WHERE d.school_id = pr.school_id
       AND d.file_log_id = pr.file_log_id) ELSE 0 END AS hidden_deleted
FROM pairs pr
"""

RETURNING_REVIEWS_SQL = SNAPSHOT_PRELUDE + """,
pos AS (SELECT i.school_id, i.review_id, i.file_log_id, s.idx FROM ids i
        JOIN seq s ON s.school_id = i.school_id AND s.file_log_id = i.file_log_id)
SELECT c.school_id, c.review_id, c.file_log_id,
       c.idx - (SELECT max(e.idx) FROM pos e WHERE e.school_id = c.school_id AND e.review_id = c.review_id
                AND e.idx < c.idx) - 1 AS absent_snapshots
FROM pos c
WHERE NOT EXISTS (SELECT 1 FROM pos p WHERE p.school_id = c.school_id AND p.review_id = c.review_id AND p.idx = c.idx - 1)
  AND EXISTS (SELECT 1 FROM pos p WHERE p.school_id = c.school_id AND p.review_id = c.review_id AND p.idx < c.idx)
"""

REVIEW_PRESENCE_SPANS_SQL = SNAPSHOT_PRELUDE + """,
pos AS (SELECT i.school_id, i.review_id, i.file_log_id, s.idx FROM ids i
        JOIN seq s ON s.school_id = i.school_id AND s.file_log_id = i.file_log_id),
starts AS (SELECT * FROM pos c WHERE NOT EXISTS (SELECT 1 FROM pos p WHERE p.school_id = c.school_id
           AND p.review_id = c.review_id AND p.idx = c.idx - 1)),
ends AS (SELECT * FROM pos c WHERE NOT EXISTS (SELECT 1 FROM pos n WHERE n.school_id = c.school_id
         AND n.review_id = c.review_id AND n.idx = c.idx + 1))
SELECT s.school_id, s.review_id, s.file_log_id AS first_file_log_id, e.file_log_id AS last_file_log_id,
       e.idx - s.idx + 1 AS snapshots
FROM starts s JOIN ends e ON e.school_id = s.school_id AND e.review_id = s.review_id
WHERE e.idx = (SELECT min(e2.idx) FROM ends e2 WHERE e2.school_id = s.school_id AND e2.review_id = s.review_id
               AND e2.idx >= s.idx)
"""

REVIEW_EDITS_SQL = SNAPSHOT_PRELUDE + """,
one AS (SELECT DISTINCT ON (school_id, file_log_id, review_id) * FROM scoped
        ORDER BY school_id, file_log_id, review_id, stage_id)
SELECT c.school_id, c.review_id, c.file_log_id, pr.prev_file_log_id,
  list_filter([
    CASE WHEN c.review_title IS DISTINCT FROM p.review_title THEN 'review_title' END,
    CASE WHEN c.reviewer_name IS DISTINCT FROM p.reviewer_name THEN 'reviewer_name' END,
    CASE WHEN c.review IS DISTINCT FROM p.review THEN 'review' END,
    CASE WHEN c.response IS DISTINCT FROM p.response THEN 'response' END,
    CASE WHEN c.rate_curriculum IS DISTINCT FROM p.rate_curriculum THEN 'rate_curriculum' END,
    CASE WHEN c.rate_instructors IS DISTINCT FROM p.rate_instructors THEN 'rate_instructors' END,
    CASE WHEN c.rate_job_assistance IS DISTINCT FROM p.rate_job_assistance THEN 'rate_job_assistance' END,
    CASE WHEN c.rate_overall_experience IS DISTINCT FROM p.rate_overall_experience THEN 'rate_overall_experience' END
  ], lambda x: x IS NOT NULL) AS changed
FROM pairs pr
JOIN one c ON c.school_id = pr.school_id AND c.file_log_id = pr.file_log_id
JOIN one p ON p.school_id = pr.school_id AND p.file_log_id = pr.prev_file_log_id AND p.review_id = c.review_id
WHERE len(list_filter([
    c.review_title IS DISTINCT FROM p.review_title, c.reviewer_name IS DISTINCT FROM p.reviewer_name,
    c.review IS DISTINCT FROM p.review, c.response IS DISTINCT FROM p.response,
    c.rate_curriculum IS DISTINCT FROM p.rate_curriculum, c.rate_instructors IS DISTINCT FROM p.rate_instructors,
    c.rate_job_assistance IS DISTINCT FROM p.rate_job_assistance,
    c.rate_overall_experience IS DISTINCT FROM p.rate_overall_experience], lambda x: x)) > 0
"""

SCHOOL_SNAPSHOT_GAPS_SQL = SNAPSHOT_PRELUDE + """
SELECT p.school_id, e.file_log_id, p.prev_file_log_id, p.file_log_id AS next_file_log_id
FROM pairs p JOIN elig e ON e.file_log_id > p.prev_file_log_id AND e.file_log_id < p.file_log_id
"""

RATING_DRIFT_SQL = SNAPSHOT_PRELUDE + """,
one AS (SELECT DISTINCT school_id, file_log_id, review_id, rate_overall_experience FROM scoped),
means AS (SELECT school_id, file_log_id, avg(rate_overall_experience) AS a FROM one GROUP BY 1, 2)
SELECT p.school_id, p.file_log_id, p.prev_file_log_id, c.a AS avg_overall, q.a AS prev_avg_overall,
       c.a - q.a AS change
FROM pairs p
JOIN means c ON c.school_id = p.school_id AND c.file_log_id = p.file_log_id
JOIN means q ON q.school_id = p.school_id AND q.file_log_id = p.prev_file_log_id
"""

SCHOOL_ACTIVITY_SUMMARY_SQL = SNAPSHOT_PRELUDE + """
SELECT s.school_id, sc.school_name, min(s.file_log_id) AS first_file_log_id, max(s.file_log_id) AS last_file_log_id,
       count(*) AS snapshots,
       (SELECT count(DISTINCT review_id) FROM ids i WHERE i.school_id = s.school_id) AS distinct_reviews,
       max(s.total_reviews) AS max_total,
       arg_max(s.total_reviews, s.file_log_id) AS last_total
FROM seq s LEFT JOIN schools sc ON sc.school_id = s.school_id
GROUP BY s.school_id, sc.school_name
"""

DELETED_RATING_PROFILE_SQL = SNAPSHOT_PRELUDE + """,
lost AS (
  SELECT DISTINCT d.difference_id, d.school_id, p.review_id, r.rate_overall_experience
  FROM drops d
  JOIN ids p ON p.school_id = d.school_id AND p.file_log_id = d.first_file_log_id
  JOIN scoped r ON r.school_id = p.school_id AND r.file_log_id = p.file_log_id AND r.review_id = p.review_id
  WHERE NOT EXISTS (SELECT 1 FROM ids c WHERE c.school_id = d.school_id
                    AND c.file_log_id = d.second_file_log_id AND c.review_id = p.review_id)
),
kept AS (
  SELECT r.school_id, avg(r.rate_overall_experience) AS kept_avg_overall
  FROM scoped r JOIN seq s ON s.school_id = r.school_id AND s.file_log_id = r.file_log_id
  WHERE s.idx = s.n_snapshots GROUP BY r.school_id
)
SELECT l.school_id, count(*) AS lost_reviews, avg(l.rate_overall_experience) AS lost_avg_overall,
       any_value(k.kept_avg_overall) AS kept_avg_overall
FROM lost l LEFT JOIN kept k ON k.school_id = l.school_id
GROUP BY l.school_id
"""

FILE_LOADED_TOTALS_SQL = """
SELECT f.file_log_id, f.file_name,
       (SELECT count(*) FROM reviews_log r WHERE r.file_log_id = f.file_log_id) AS loaded_reviews
FROM file_log f
"""

VOLUME_GATE_SQL = """
SELECT f.file_log_id, t.n AS loaded_reviews, CASE WHEN t.n > 0 AND t.n < 5124 THEN 0 ELSE 1 END AS enabled
FROM file_log f, LATERAL (SELECT count(*) AS n FROM reviews_log r WHERE r.file_log_id = f.file_log_id) t
WHERE f.status = 1
"""

ENABLE_COMPLETED_SQL = """
SELECT file_log_id, file_name, processed_date, received_time, status,
       CASE WHEN status = 1 THEN 1 ELSE enabled END AS enabled
FROM file_log
"""

DISABLE_LOW_VOLUME_SQL = """
SELECT f.file_log_id, f.file_name, f.processed_date, f.received_time, f.status,
       CASE WHEN t.n > 0 AND t.n < 5124 THEN 0 ELSE f.enabled END AS enabled
FROM file_log f, LATERAL (SELECT count(*) AS n FROM reviews_log r WHERE r.file_log_id = f.file_log_id) t
"""

REPAIR_LEDGER_FLAGS_SQL = """
SELECT f.file_log_id, f.file_name, f.processed_date, f.received_time, f.status,
       CASE WHEN t.n > 0 AND t.n < 5124 THEN 0 WHEN f.status = 1 THEN 1 ELSE f.enabled END AS enabled
FROM file_log f, LATERAL (SELECT count(*) AS n FROM reviews_log r WHERE r.file_log_id = f.file_log_id) t
"""

LATE_FILES_SQL = """
SELECT * FROM (
  SELECT f.file_log_id, f.file_name, f.received_time,
         (SELECT max(g.received_time) FROM file_log g WHERE g.file_log_id < f.file_log_id) AS newest_earlier_received
  FROM file_log f
) WHERE received_time < newest_earlier_received
"""
# days_late is checked in the tests (whole days, rounded down) rather than here.

DUPLICATE_LEDGER_NAMES_SQL = """
SELECT file_name, count(*) AS registrations, list(file_log_id ORDER BY file_log_id) AS file_log_ids,
       sum(CASE WHEN status = 1 THEN 1 ELSE 0 END) AS completed
FROM file_log GROUP BY file_name HAVING count(*) >= 2
"""

SNAPSHOT_VOLUME_TREND_SQL = """
WITH done AS (
  SELECT f.file_log_id, f.received_time, f.enabled,
         (SELECT count(*) FROM reviews_log r WHERE r.file_log_id = f.file_log_id) AS loaded_reviews
  FROM file_log f WHERE f.status = 1
), prev AS (
  SELECT *, lag(loaded_reviews) OVER (ORDER BY file_log_id) AS prev_loaded_reviews FROM done
)
SELECT file_log_id, received_time, enabled, loaded_reviews, prev_loaded_reviews,
       CASE WHEN prev_loaded_reviews IS NULL OR prev_loaded_reviews = 0 THEN NULL
            ELSE loaded_reviews::DOUBLE / prev_loaded_reviews END AS ratio
FROM prev
"""

CALIBRATE_MIN_REVIEWS_SQL = """
WITH ref AS (
  SELECT f.file_log_id, count(*) AS total FROM file_log f JOIN reviews_log r ON r.file_log_id = f.file_log_id
  WHERE f.status = 1 GROUP BY f.file_log_id ORDER BY f.file_log_id LIMIT 1
)
SELECT file_log_id AS reference_file_log_id, total AS reference_total,
       CAST(ceil(total * 97 / 100.0) AS BIGINT) AS min_reviews FROM ref
"""

LATEST_LOADS_SQL = """
SELECT file_log_id, file_name, processed_date, status, enabled,
       row_number() OVER (ORDER BY processed_date DESC, file_log_id DESC) AS position
FROM file_log ORDER BY processed_date DESC, file_log_id DESC LIMIT 1000
"""

PENDING_FILES_SQL = """
SELECT l.file_name, l.last_write_time FROM landing_files l
WHERE contains(lower(l.file_name), '.json')
  AND NOT EXISTS (SELECT 1 FROM file_log f WHERE f.file_name = l.file_name AND f.status = 1)
"""

ALREADY_REGISTERED_SQL = """
SELECT p.file_name, f.file_log_id, f.status, f.enabled
FROM (""" + PENDING_FILES_SQL + """) p JOIN file_log f ON f.file_name = p.file_name
"""

ARRIVAL_ORDER_SQL = """
SELECT file_name, last_write_time, row_number() OVER (ORDER BY last_write_time, file_name) AS position
FROM (""" + PENDING_FILES_SQL + ")"

ASSIGN_KEYS_SQL = """
SELECT file_name, (SELECT max(file_log_id) FROM file_log)
       + row_number() OVER (ORDER BY last_write_time, file_name) AS file_log_id
FROM landing_files l
WHERE contains(lower(l.file_name), '.json')
  AND NOT EXISTS (SELECT 1 FROM file_log f WHERE f.file_name = l.file_name)
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'reviews_log' AS table_name, count(*) AS row_count FROM reviews_log
UNION ALL SELECT 'file_log', count(*) FROM file_log
UNION ALL SELECT 'schools', count(*) FROM schools
UNION ALL SELECT 'landing_files', count(*) FROM landing_files
"""

NAME_LENGTH_PROFILE_SQL = """
SELECT 'schools.school_name' AS column_name, max(length(rtrim(school_name, ' '))) AS max_length FROM schools
UNION ALL SELECT 'landing_files.file_name', max(length(rtrim(file_name, ' '))) FROM landing_files
UNION ALL SELECT 'file_log.file_name', max(length(rtrim(file_name, ' '))) FROM file_log
"""

STAGE_ID_RANGE_SQL = """
SELECT file_log_id, min(stage_id) AS first_stage_id, max(stage_id) AS last_stage_id,
       count(DISTINCT stage_id) AS stage_ids
FROM reviews_log GROUP BY file_log_id
"""

REVIEW_ID_LIST_SQL = """
SELECT school_id, file_log_id, string_agg(CAST(review_id AS VARCHAR), ', ' ORDER BY review_id) AS review_ids
FROM (SELECT DISTINCT school_id, file_log_id, review_id FROM reviews_log)
GROUP BY school_id, file_log_id
"""

LOOKUP_REVIEWS_SQL = """
SELECT * FROM reviews_log
WHERE school_id = 1 AND file_log_id = (SELECT max(file_log_id) FROM reviews_log WHERE school_id = 1)
"""

SCAN_TABLE_SQL = "SELECT * FROM file_log"

FILTER_FILES_SQL = """
SELECT file_name, last_write_time FROM landing_files
WHERE contains(lower(file_name), '.json') AND last_write_time > TIMESTAMP '2026-05-06 05:00:00'
"""

LIST_FILES_SQL = "SELECT file_name, creation_time, last_write_time FROM landing_files"

# Reviews of each school over its snapshots in the order received.
_TIMED = SNAPSHOT_PRELUDE + """,
timed AS (
  SELECT s.school_id, s.file_log_id, e.received_time,
         row_number() OVER w AS n, lead(e.received_time) OVER w AS next_time
  FROM snap s JOIN elig e USING (file_log_id)
  WINDOW w AS (PARTITION BY s.school_id ORDER BY e.received_time, s.file_log_id)
),
held AS (
  SELECT t.*, r.review_id, r.rate_overall_experience AS rating, r.response
  FROM scoped r JOIN timed t ON t.school_id = r.school_id AND t.file_log_id = r.file_log_id
)
"""

REVIEW_SURVIVAL_SQL = _TIMED + """,
spans AS (
  SELECT f.rating, l.next_time IS NOT NULL AS gone,
         CAST(floor(epoch(coalesce(l.next_time, l.received_time) - f.received_time) / 86400) AS BIGINT) AS days
  FROM (SELECT school_id, review_id, min(n) AS a, max(n) AS b FROM held GROUP BY ALL) x
  JOIN (SELECT DISTINCT school_id, review_id, n, rating, received_time FROM held) f
    ON f.school_id = x.school_id AND f.review_id = x.review_id AND f.n = a
  JOIN timed l ON l.school_id = x.school_id AND l.n = b
),
steps AS (
  SELECT g.rating, g.days, g.removed,
         (SELECT count(*) FROM spans s WHERE s.rating IS NOT DISTINCT FROM g.rating AND s.days >= g.days) AS at_risk
  FROM (SELECT rating, days, count(*) AS removed FROM spans WHERE gone GROUP BY ALL) g
)
SELECT rating, days, at_risk, removed,
       (SELECT product(1 - b.removed / b.at_risk) FROM steps b
        WHERE b.rating IS NOT DISTINCT FROM a.rating AND b.days <= a.days) AS survival
FROM steps a
"""

SCHOOL_RESPONSE_TIMES_SQL = _TIMED + """,
reviews AS (
  SELECT school_id, min(n) AS a, min(CASE WHEN response IS NOT NULL THEN n END) AS b
  FROM held GROUP BY school_id, review_id HAVING min(n) > 1
)
SELECT r.school_id, count(*) AS new_reviews, count(b) AS answered,
       median(CAST(floor(epoch(y.received_time - x.received_time) / 86400) AS DOUBLE)) AS median_days
FROM reviews r JOIN timed x ON x.school_id = r.school_id AND x.n = a
LEFT JOIN timed y ON y.school_id = r.school_id AND y.n = b
GROUP BY r.school_id
"""
