"""DuckDB reference queries that compute the incremental jobs' final results from the full tables."""

from trendlearn.plans.common_sql import CSV_RECORDS, VALID_RECORD_PREDICATE, log_rows
from trendlearn.plans.overlap_sql import PAIR_METRICS

INGEST_COUNTS = f"""
SELECT file_name, count(*) FILTER (good) AS loaded, count(*) FILTER (NOT good) AS rejected,
       max(views) FILTER (good) AS max_views
FROM (SELECT *, {VALID_RECORD_PREDICATE} AS good FROM ({CSV_RECORDS})) GROUP BY file_name
"""

FOLLOWING_APPEARANCES = f"""
WITH log AS ({log_rows("trending_at")})
SELECT row_id, video_id, trending_at FROM log b
WHERE country = 'GB' AND EXISTS (
    SELECT 1 FROM log a
    WHERE a.country = 'US' AND a.video_id = b.video_id
      AND a.trending_at BETWEEN b.trending_at - INTERVAL 24 HOURS AND b.trending_at)
"""

DAILY_COUNTS = f"""
SELECT trending_at::date AS trending_day, country, category,
       count(DISTINCT (video_id, trending_at)) AS appearances, count(DISTINCT video_id) AS videos
FROM ({log_rows("category", "trending_at")}) GROUP BY ALL
"""

VIDEO_STATES = f"""
SELECT country, video_id, len(series) AS appearances, series[1] AS first_views,
       series[2] AS second_views, series[-1] AS last_views, list_max(series) AS peak_views
FROM (SELECT country, video_id, list(views ORDER BY row_id) AS series
      FROM ({log_rows("views")}) GROUP BY ALL)
"""

OVERLAP_SNAPSHOTS = f"""
WITH log AS (
    SELECT *, strftime(trending_at, '%Y-%m') AS own_month
    FROM ({log_rows("category", "trending_at")})),
covered AS (
    SELECT * FROM log JOIN (SELECT DISTINCT own_month AS month FROM log) ON own_month <= month)
SELECT month, category, {PAIR_METRICS}
FROM covered SEMI JOIN (SELECT * FROM covered WHERE country = 'US') USING (month, video_id)
GROUP BY month, category HAVING total_a > 0
"""
