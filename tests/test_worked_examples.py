"""Test jobs on small synthetic logs against hand-computed results."""

from datetime import date, datetime

import pytest

from tests import made_up
from tests.compare import assert_same_rows, rows_of
from trendlearn.plans import growth, overlap


def make_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour)


# Rows in arrival order: video, category, country, views, chart time.
LOG = [
    # Exceeds the surge threshold in the US by 0.01, then re-enters after a two-day gap. The last row arrives late.
    ("a", "Music", "US", 10_000, make_timestamp(1, 6)),
    ("a", "Comedy", "US", 100_001, make_timestamp(2)),
    ("a", "Music", "US", 90_000, make_timestamp(5)),
    ("a", "Music", "US", 20_000, make_timestamp(1, 18)),
    # Grows exactly tenfold in GB, which does not count as a surge. The second row is duplicated.
    ("a", "Music", "GB", 10, make_timestamp(2, 6)),
    ("a", "News", "GB", 100, make_timestamp(3)),
    ("a", "News", "GB", 100, make_timestamp(3)),
    # Starts at 0 views, so its growth ratio is null. Enters two charts at the same timestamp.
    ("b", "News", "US", 0, make_timestamp(1)),
    ("b", "News", "US", 500, make_timestamp(2)),
    ("b", "News", "GB", 7, make_timestamp(1, 12)),
    ("b", "News", "DE", 7, make_timestamp(1, 12)),
    # Each of these trends in only one country. "c" exceeds tenfold growth only before rounding.
    ("c", "Music", "US", 100_000, make_timestamp(1)),
    ("c", "Music", "US", 1_000_004, make_timestamp(1, 1)),
    ("d", "Sport", "GB", 1, make_timestamp(4)),
    ("d", "Sport", "GB", 50, datetime(2024, 2, 1)),
]

EXPECTED_RESULTS = {
    overlap.category_overlap: [
        ("Music", 5, 1, 20.0),
        ("Comedy", 1, 0, 0.0),
        ("News", 2, 3, 150.0),
    ],
    overlap.category_overlap_distinct: [
        ("Music", 2, 1, 50.0),
        ("Comedy", 1, 0, 0.0),
        ("News", 1, 2, 200.0),
    ],
    overlap.category_mismatch: [
        ("Music", "Music", 1, 1, False),
        ("Music", "News", 2, 1, True),
        ("News", "News", 1, 1, False),
    ],
    overlap.category_country_counts: [
        ("US", "Music", 5, 2, 2, 62.5),
        ("US", "Comedy", 1, 1, 0, 12.5),
        ("US", "News", 2, 1, 1, 25.0),
        ("GB", "Music", 1, 1, 0, 100 / 6),
        ("GB", "News", 3, 2, 1, 50.0),
        ("GB", "Sport", 2, 1, 1, 100 / 3),
        ("DE", "News", 1, 1, 0, 100.0),
    ],
    overlap.country_exclusive_videos: [
        ("US", "Music", 2, 1, 2, 50.0),
        ("US", "Comedy", 1, 0, 0, 0.0),
        ("US", "News", 1, 0, 0, 0.0),
        ("GB", "Music", 1, 0, 0, 0.0),
        ("GB", "News", 2, 0, 0, 0.0),
        ("GB", "Sport", 1, 1, 2, 100.0),
        ("DE", "News", 1, 0, 0, 0.0),
    ],
    overlap.video_country_reach: [
        ("a", 2, ["US", "GB"], 7, 24.0),
        ("b", 3, ["US", "DE", "GB"], 4, 12.0),
    ],
    overlap.cross_country_lag: [
        ("US", "GB", 2, 18.0, 18.0),
        ("US", "DE", 1, 12.0, 12.0),
    ],
    growth.first_second_views: [
        ("US", "a", 10_000, 100_001, 1000.01),
        ("GB", "a", 10, 100, 1000.0),
        ("US", "b", 0, 500, None),
        ("US", "c", 100_000, 1_000_004, 1000.0),
        ("GB", "d", 1, 50, 5000.0),
    ],
    growth.view_growth: [
        ("US", "a", 10_000, 100_001, 1000.01),
        ("GB", "d", 1, 50, 5000.0),
    ],
    growth.view_growth_by_time: [
        ("GB", "d", make_timestamp(4), datetime(2024, 2, 1), 1, 50, 5000.0)
    ],
    growth.view_growth_steps: [(14, "GB", "d", 2, 1, 50, 5000.0)],
    growth.top_growth_per_category: [
        ("US", "Music", 1, "a", 1000.01),
        ("US", "Music", 2, "c", 1000.0),
        ("GB", "Music", 1, "a", 1000.0),
        ("GB", "Sport", 1, "d", 5000.0),
    ],
    growth.growth_by_category: [
        ("US", "Music", 2, 1, 1000.005, 1000.01),
        ("GB", "Music", 1, 0, 1000.0, 1000.0),
        ("GB", "Sport", 1, 1, 5000.0, 5000.0),
    ],
    growth.growth_by_days_trending: [
        ("US", 0, 2, 100.0),
        ("US", 1, 1, 500.005),
        ("US", 4, 1, 450.0),
        ("GB", 0, 3, 100.0),
        ("GB", 1, 1, 1000.0),
        ("GB", 28, 1, 5000.0),
        ("DE", 0, 1, 100.0),
    ],
    growth.surge_crossover: [
        ("US", True, 1, 1, 100.0),
        ("US", False, 1, 0, 0.0),
        ("GB", True, 1, 0, 0.0),
        ("GB", False, 1, 1, 100.0),
    ],
    growth.surge_staying_power: [
        ("US", True, 1, 3.0, 3.0),
        ("US", False, 1, 1.0, 1.0),
        ("GB", True, 1, 2.0, 2.0),
        ("GB", False, 1, 2.0, 2.0),
    ],
    growth.chart_runs: [
        (
            "US",
            "a",
            1,
            date(2024, 1, 1),
            date(2024, 1, 2),
            None,
            10_000,
            100_001,
            90_001,
        ),
        ("US", "a", 2, date(2024, 1, 5), date(2024, 1, 5), 2, 90_000, 90_000, 0),
        ("GB", "a", 1, date(2024, 1, 2), date(2024, 1, 3), None, 10, 100, 90),
        ("US", "b", 1, date(2024, 1, 1), date(2024, 1, 2), None, 0, 500, 500),
        ("GB", "b", 1, date(2024, 1, 1), date(2024, 1, 1), None, 7, 7, 0),
        ("DE", "b", 1, date(2024, 1, 1), date(2024, 1, 1), None, 7, 7, 0),
        (
            "US",
            "c",
            1,
            date(2024, 1, 1),
            date(2024, 1, 1),
            None,
            100_000,
            1_000_004,
            900_004,
        ),
        ("GB", "d", 1, date(2024, 1, 4), date(2024, 1, 4), None, 1, 1, 0),
        ("GB", "d", 2, date(2024, 2, 1), date(2024, 2, 1), 27, 50, 50, 0),
    ],
}


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    rows = [(row_id, *row) for row_id, row in enumerate(LOG)]
    return made_up.write_tables(tmp_path_factory.mktemp("worked"), trending_log=rows)


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_result(spark, log_dir, job):
    assert_same_rows(rows_of(job(spark, log_dir)), EXPECTED_RESULTS[job])


def test_overlap_report_matches_country_regardless_of_quoting(spark, tmp_path):
    countries = ["US", '"U"S', '" GB "', '"G"B', "USA", "us"]
    lines = [
        (n, "a.csv", made_up.csv_line(country=code)) for n, code in enumerate(countries)
    ]
    data_dir = made_up.write_tables(tmp_path, trending_lines=lines)
    report_df = overlap.category_overlap_job(spark, data_dir)
    assert rows_of(report_df.select("line")) == [("Music; total: 2; 100.00% in GB",)]
