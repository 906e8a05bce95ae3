"""Check that estimates meet their error bounds, even on a log far larger than the sketches."""

from bisect import bisect_left, bisect_right

import duckdb
import pytest

from tests.compare import rows_of, run_sql
from trendlearn.plans import estimates, growth_sql, overlap_sql
from trendlearn.plans.common_sql import log_rows, trim_whitespace

# Synthetic rows: a third share one hot video ID, a tenth follow a power law, the rest are uniform.
_LARGE_LOG_SQL = """
SELECT i AS row_id,
       'v' || CASE WHEN i % 3 = 0 THEN -1
                   WHEN i % 10 = 1 THEN floor(pow(500, (hash(i) % 10000) / 10000))::bigint
                   ELSE (hash(i) % 400000)::bigint END AS video_id,
       'c' || hash(i, 'category') % 3 AS category,
       ['US', 'US', 'GB', 'DE'][(hash(-i) % 4)::int + 1] AS country,
       (hash(i::text) % 10000)::bigint AS views
FROM range(1200000) AS numbers(i)
"""


@pytest.fixture(scope="module", params=["sample", "awkward", "long"])
def log_dir(request, tmp_path_factory):
    if request.param != "long":
        return request.getfixturevalue(f"{request.param}_dir")
    data_dir = tmp_path_factory.mktemp("long")
    duckdb.sql(_LARGE_LOG_SQL).write_parquet(f"{data_dir}/trending_log.parquet")
    return str(data_dir)


def test_distinct_videos(spark, log_dir):
    profile = rows_of(run_sql(overlap_sql.CATEGORY_PROFILE, log_dir))
    per_country_sql = (
        f"SELECT country, count(DISTINCT video_id) FROM ({log_rows('category')})"
    )
    country_videos = dict(rows_of(run_sql(f"{per_country_sql} GROUP BY ALL", log_dir)))
    estimated = estimates.approx_distinct_videos(spark, log_dir).collect()
    assert len(estimated) == len(profile)
    for row, exact in zip(sorted(estimated), sorted(profile)):
        assert row[:3] == exact[:3]
        assert row.videos == pytest.approx(exact[3], rel=0.05, abs=2)
        assert row.country_videos == pytest.approx(
            country_videos[row.country], rel=0.05, abs=2
        )


def test_country_overlap(spark, log_dir, tmp_path):
    similarity = rows_of(run_sql(overlap_sql.CHART_SIMILARITY, log_dir))
    estimated = estimates.approx_country_overlap(
        spark, log_dir, f"{tmp_path}/sketches"
    ).collect()
    assert len(estimated) == len(similarity)
    for row, (*pair, videos_a, videos_b, intersection_size, _) in zip(
        sorted(estimated), sorted(similarity)
    ):
        union_size = videos_a + videos_b - intersection_size
        assert list(row[:2]) == pair
        assert row[2:] == pytest.approx(
            (union_size, intersection_size), abs=max(2, 0.03 * union_size)
        )
        assert 0 <= row.shared_videos <= row.either_videos
    sketch_rows = spark.read.parquet(f"{tmp_path}/sketches").collect()
    assert max(len(row.sketch) for row in sketch_rows) < 2**20


def test_growth_quantiles(spark, log_dir):
    sorted_growth_sql = f"""
        SELECT country, list(pct ORDER BY pct) FROM ({growth_sql.FIRST_SECOND_VIEWS})
        WHERE pct IS NOT NULL GROUP BY country
    """
    growth_by_country = dict(rows_of(run_sql(sorted_growth_sql, log_dir)))
    rows = sorted(estimates.approx_growth_quantiles(spark, log_dir).collect())
    assert [row[:2] for row in rows] == [
        (country, percentile)
        for country in sorted(growth_by_country)
        for percentile in (50, 90, 99)
    ]
    for row in rows:
        values = growth_by_country[row.country]
        min_rank = bisect_left(values, row.pct) + 1
        max_rank = bisect_right(values, row.pct)
        tolerance = 0.001 * len(values) + 1
        assert row.videos == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row.percentile / 100 * len(values)
            <= max_rank + tolerance
        )


def test_frequent_videos(spark, log_dir):
    counts_sql = (
        f"SELECT {trim_whitespace('video_id')} AS video, count(*) FROM trending_log"
    )
    counts = dict(
        rows_of(run_sql(f"{counts_sql} WHERE video <> '' GROUP BY video", log_dir))
    )
    total = sum(counts.values())
    estimated = estimates.approx_frequent_videos(spark, log_dir).collect()
    heavy_hitters = {video for video, count in counts.items() if count >= 0.002 * total}
    assert heavy_hitters and heavy_hitters <= {row.video_id for row in estimated}
    for row in estimated:
        assert counts[row.video_id] >= 0.001 * total
        assert abs(row.appearances - counts[row.video_id]) <= 0.001 * total
        assert row.total_rows == total
