"""DuckDB reference query for the forecast model's input data."""

from trendlearn.plans.common_sql import log_rows

FIRST_APPEARANCES = f"""
SELECT video_id, category, country, views,
       if(trending_at < '2024-05-01', 'train', 'test') AS split,
       count(DISTINCT country) OVER (PARTITION BY video_id) > 1 AS abroad
FROM ({log_rows("category", "views", "trending_at")})
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY trending_at, row_id) = 1
"""
