"""DuckDB reference queries for the chart comparison jobs."""

from trendlearn.plans.common_sql import CSV_RECORDS, log_rows, pct

_PAIR_ROWS = """
SELECT * FROM log
WHERE country = 'US'
   OR country = 'GB' AND video_id IN (SELECT video_id FROM log WHERE country = 'US')
"""

PAIR_METRICS = f"""
count(*) FILTER (country = 'US') AS total_a,
count(*) FILTER (country = 'GB') AS matched_b,
{pct("matched_b", "total_a")} AS pct
"""

_OVERLAP = f"""
SELECT category, {PAIR_METRICS} FROM ({_PAIR_ROWS}) GROUP BY category HAVING total_a > 0
"""

_RUN_STARTS = f"""
SELECT video_id, country, min(trending_at) AS start, count(*) AS appearances
FROM ({log_rows("trending_at")}) GROUP BY ALL
"""

OVERLAP_REPORT = f"""
WITH log AS (SELECT * FROM ({CSV_RECORDS}) WHERE video_id IS NOT NULL AND category IS NOT NULL)
SELECT *, printf('%s; total: %d; %.2f%% in GB', category, total_a, pct) AS line FROM ({_OVERLAP})
"""

CATEGORY_OVERLAP = f"WITH log AS ({log_rows('category')}) {_OVERLAP}"

DISTINCT_VIDEO_OVERLAP = f"""
WITH log AS (SELECT DISTINCT video_id, category, country FROM ({log_rows("category")})) {_OVERLAP}
"""

MONTHLY_OVERLAP = f"""
WITH log AS (
    SELECT *, strftime(trending_at, '%Y-%m') AS month FROM ({log_rows("category", "trending_at")}))
SELECT month, category, {PAIR_METRICS}
FROM log SEMI JOIN (SELECT * FROM log WHERE country = 'US') USING (month, video_id)
GROUP BY month, category HAVING total_a > 0
"""

ALL_PAIRS_OVERLAP = f"""
WITH log AS ({log_rows("category")}),
totals AS (SELECT country AS country_a, category, count(*) AS total_a FROM log GROUP BY ALL),
matched AS (
    SELECT country_a, country AS country_b, category, count(*) AS n
    FROM log JOIN (SELECT DISTINCT video_id, country AS country_a FROM log) USING (video_id)
    GROUP BY ALL)
SELECT country_a, country_b, category, total_a, coalesce(n, 0) AS matched_b,
       {pct("matched_b", "total_a")} AS pct,
       printf('%s; total: %d; %.2f%% in %s', category, total_a, pct, country_b) AS line
FROM totals
JOIN (SELECT DISTINCT country AS country_b FROM log) ON country_a <> country_b
LEFT JOIN matched USING (country_a, country_b, category)
"""

MATCHED_APPEARANCES = f"""
WITH log AS ({log_rows("category")}) SELECT row_id, video_id, category, country FROM ({_PAIR_ROWS})
"""

CATEGORY_MISMATCH = f"""
WITH log AS ({log_rows("category")}),
filed AS (
    SELECT video_id, arg_min(category, row_id) AS category_a
    FROM log WHERE country = 'US' GROUP BY video_id)
SELECT category_a, category AS category_b, count(*) AS matched_b,
       count(DISTINCT video_id) AS videos, category_a <> category AS differs
FROM log JOIN filed USING (video_id) WHERE country = 'GB' GROUP BY category_a, category
"""

CATEGORY_PROFILE = f"""
SELECT country, category, count(*) AS appearances, count(DISTINCT video_id) AS videos,
       count(DISTINCT video_id) FILTER (video_rows > 1) AS repeat_videos,
       count(*) / any_value(chart_rows) * 100 AS share_pct
FROM (
    SELECT *, count(*) OVER (PARTITION BY country, category, video_id) AS video_rows,
           count(*) OVER (PARTITION BY country) AS chart_rows
    FROM ({log_rows("category")}))
GROUP BY country, category
"""

EXCLUSIVE_VIDEOS = f"""
SELECT country, category, count(DISTINCT video_id) AS videos,
       count(DISTINCT video_id) FILTER (charts = 1) AS exclusive_videos,
       count(*) FILTER (charts = 1) AS exclusive_appearances,
       exclusive_videos / videos * 100 AS exclusive_pct
FROM (
    SELECT *, count(DISTINCT country) OVER (PARTITION BY video_id) AS charts
    FROM ({log_rows("category")}))
GROUP BY country, category
"""

CHART_SIMILARITY = f"""
WITH charts AS (SELECT country, list(DISTINCT video_id) AS videos FROM ({log_rows()}) GROUP BY ALL)
SELECT a.country AS country_a, b.country AS country_b,
       len(a.videos) AS videos_a, len(b.videos) AS videos_b,
       len(list_intersect(a.videos, b.videos)) AS shared_videos,
       shared_videos / (videos_a + videos_b - shared_videos) AS jaccard
FROM charts a JOIN charts b ON a.country < b.country
"""

COUNTRY_REACH = f"""
SELECT video_id, count(*)::int AS n_countries, list(country ORDER BY start, country) AS countries,
       sum(appearances)::bigint AS appearances,
       date_diff('microsecond', min(start), max(start)) / 3.6e9 AS spread_hours
FROM ({_RUN_STARTS}) GROUP BY video_id HAVING count(*) > 1
"""

CHART_LAGS = f"""
WITH starts AS ({_RUN_STARTS})
SELECT country_a, country_b, count(*) AS videos, avg(lag) AS mean_hours, median(lag) AS median_hours
FROM (
    SELECT a.country AS country_a, b.country AS country_b,
           date_diff('microsecond', a.start, b.start) / 3.6e9 AS lag
    FROM starts a JOIN starts b ON a.video_id = b.video_id AND a.start < b.start)
GROUP BY ALL
"""
