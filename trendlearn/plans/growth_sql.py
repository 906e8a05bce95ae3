"""DuckDB reference queries for the view growth jobs."""

from trendlearn.plans.common_sql import CSV_RECORDS, log_rows, pct

_REPORT_LINE = "printf('%s;  %s, %.2f%%', country, video_id, pct)"


def _initial_growth_sql(source_sql: str, extra_columns: str = "") -> str:
    return f"""
    SELECT country, video_id,
           list(views ORDER BY row_id)[1] AS first_views,
           list(views ORDER BY row_id)[2] AS second_views,
           {pct("second_views", "first_views")} AS pct {extra_columns}
    FROM ({source_sql}) GROUP BY country, video_id HAVING count(*) > 1
    """


_CSV_ROWS = f"""
SELECT line_id AS row_id, * FROM ({CSV_RECORDS})
WHERE video_id IS NOT NULL AND country IS NOT NULL AND views IS NOT NULL
"""

_CATEGORIZED_RUNS = _initial_growth_sql(
    log_rows("category", "views"), ", arg_min(category, row_id) AS category"
)
_CATEGORIZED_RATIOS = f"SELECT * FROM ({_CATEGORIZED_RUNS}) WHERE pct IS NOT NULL"

FIRST_SECOND_VIEWS = _initial_growth_sql(log_rows("views"))

SURGES = f"SELECT * FROM ({FIRST_SECOND_VIEWS}) WHERE pct > 1000"

GROWTH_REPORT = f"""
SELECT *, row_number() OVER (ORDER BY country, pct DESC, video_id) AS position, {_REPORT_LINE} AS line
FROM ({_initial_growth_sql(_CSV_ROWS)}) WHERE pct > 1000
"""

TEXT_ORDER_REPORT = f"""
SELECT row_number() OVER (ORDER BY country, printf('%.2f', pct) DESC, video_id) AS position,
       country, video_id, {_REPORT_LINE} AS line
FROM ({SURGES})
"""

PRINTABLE_RATIOS = rf"""
SELECT country, video_id, pct FROM ({FIRST_SECOND_VIEWS})
WHERE pct IS NOT NULL AND NOT regexp_matches(country || video_id, '[;\r\n]')
"""

VIEW_SERIES = f"""
SELECT country, video_id, count(*) AS appearances, list(views ORDER BY row_id) AS series,
       count(*) FILTER (views < previous) AS falls
FROM (
    SELECT *, lag(views) OVER (PARTITION BY country, video_id ORDER BY row_id) AS previous
    FROM ({log_rows("views")}))
GROUP BY country, video_id HAVING count(*) > 1
"""

VIEW_SERIES_PIECES = f"""
SELECT country, video_id, piece, series[piece * 100 - 99 : piece * 100] AS series
FROM (
    SELECT country, video_id, series, unnest(range(1, (len(series) + 199) // 100)) AS piece
    FROM (SELECT country, video_id, list(views ORDER BY row_id) AS series
          FROM ({log_rows("views")}) GROUP BY ALL))
"""

SURGES_BY_CHART_TIME = f"""
WITH readings AS (
    SELECT * FROM ({log_rows("views", "trending_at")})
    QUALIFY row_number() OVER (PARTITION BY country, video_id, trending_at ORDER BY row_id) = 1),
runs AS (
    SELECT country, video_id, list(trending_at ORDER BY trending_at) AS times,
           list(views ORDER BY trending_at) AS series
    FROM readings GROUP BY ALL)
SELECT country, video_id, times[1] AS first_at, times[2] AS second_at,
       series[1] AS first_views, series[2] AS second_views, {pct("series[2]", "series[1]")} AS pct
FROM runs WHERE pct > 1000
"""

CONSECUTIVE_SURGES = f"""
SELECT *, {pct("views", "previous_views")} AS pct
FROM (
    SELECT row_id, country, video_id, row_number() OVER run AS appearance,
           lag(views) OVER run AS previous_views, views
    FROM ({log_rows("views", "trending_at")})
    WINDOW run AS (PARTITION BY country, video_id ORDER BY trending_at, row_id))
WHERE pct > 1000
"""

FASTEST_GROWING = f"""
SELECT country, category,
       row_number() OVER (PARTITION BY country, category ORDER BY pct DESC, video_id)::int AS rank,
       video_id, pct
FROM ({_CATEGORIZED_RATIOS}) QUALIFY rank <= 10
"""

GROWTH_BY_CATEGORY = f"""
SELECT country, category, count(*) AS videos, count(*) FILTER (pct > 1000) AS surges,
       median(pct) AS median_pct, max(pct) AS max_pct
FROM ({_CATEGORIZED_RATIOS}) GROUP BY ALL
"""

THRESHOLD_SWEEP = f"""
SELECT country, threshold, count(*) AS videos, count(*) FILTER (pct > threshold) AS n_above,
       n_above / videos * 100 AS share_pct
FROM (
    SELECT *, unnest([100, 200, 500, 1000, 2000, 5000, 10000]) AS threshold
    FROM ({FIRST_SECOND_VIEWS}) WHERE pct IS NOT NULL)
GROUP BY country, threshold
"""

GROWTH_BY_DAYS_TRENDING = f"""
WITH daily AS (
    SELECT country, video_id, trending_at::date AS day, max(views) AS views
    FROM ({log_rows("views", "trending_at")}) GROUP BY ALL),
starts AS (
    SELECT country, video_id, min(day) AS first_day, arg_min(views, day) AS first_views
    FROM daily GROUP BY ALL)
SELECT country, (day - first_day)::int AS day_offset, count(*) AS videos,
       median(views / first_views * 100) AS median_pct
FROM daily JOIN starts USING (country, video_id) WHERE first_views <> 0 GROUP BY ALL
"""

SURGE_CROSSOVER = f"""
WITH reach AS (SELECT video_id, count(DISTINCT country) AS charts
               FROM ({log_rows("views")}) GROUP BY video_id)
SELECT country, pct > 1000 AS surged, count(*) AS videos,
       count(*) FILTER (charts > 1) AS abroad_videos, abroad_videos / videos * 100 AS abroad_pct
FROM ({FIRST_SECOND_VIEWS}) JOIN reach USING (video_id)
WHERE pct IS NOT NULL GROUP BY country, surged
"""

SURGE_TRENDING_DURATION = f"""
SELECT country, pct > 1000 AS surged, count(*) AS videos, avg(days) AS mean_days,
       median(days) AS median_days
FROM ({_initial_growth_sql(log_rows("views", "trending_at"), ", count(DISTINCT trending_at::date) AS days")})
WHERE pct IS NOT NULL GROUP BY country, surged
"""

TRENDING_STREAKS = f"""
WITH log AS (
    SELECT *, trending_at::date AS day,
           day - (dense_rank() OVER (PARTITION BY country, video_id ORDER BY day))::int AS stay
    FROM ({log_rows("views", "trending_at")})),
stays AS (
    SELECT country, video_id, min(day) AS first_day, max(day) AS last_day,
           list(views ORDER BY trending_at, row_id) AS series
    FROM log GROUP BY country, video_id, stay)
SELECT country, video_id, (row_number() OVER in_time)::int AS run_number, first_day, last_day,
       (first_day - lag(last_day) OVER in_time - 1)::int AS days_away,
       series[1] AS entry_views, series[-1] AS exit_views, exit_views - entry_views AS views_gained
FROM stays WINDOW in_time AS (PARTITION BY country, video_id ORDER BY first_day)
"""
