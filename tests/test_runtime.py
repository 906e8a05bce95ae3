"""Test the shared work directory and the query plan properties that must hold at any scale."""

import re
from unittest.mock import Mock

import pytest

from trendlearn.plans import estimates, growth, loading, overlap
from trendlearn.runtime import resolve_output_folder, with_defaults, get_work_root


def mock_spark_session(master: str, work_dir: str | None = None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = work_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


@pytest.fixture
def plan_of(spark, sample_dir, capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})

    def explain(job) -> str:
        job(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def test_output_defaults_to_configured_work_dir():
    spark = mock_spark_session("yarn", "hdfs:///work/")
    first, second = (resolve_output_folder(spark, None, "report") for _ in range(2))
    assert first.startswith("hdfs:///work/report-") and first != second
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///work/")


def test_temp_dir_fallback_requires_local_mode():
    assert get_work_root(mock_spark_session("local[2]"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_work_root(mock_spark_session("yarn"))


def test_with_defaults_preserves_session_config_and_resets_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with with_defaults(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert unset_key not in spark.conf.getAll


def test_overlap_scans_once_with_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(overlap.category_overlap)
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<video_id:string,category:string,country:string>"
    ]
    assert "Or(StringContains(country,US),StringContains(country,GB))" in plan


@pytest.mark.parametrize(
    "job, limits",
    [(growth.view_growth, ["2"]), (growth.top_growth_per_category, ["10", "2"])],
)
def test_rank_limits_apply_before_shuffle(plan_of, job, limits):
    assert re.findall(r"WindowGroupLimit .*, (\d+), Partial", plan_of(job)) == limits


def test_csv_lines_are_parsed_once(plan_of):
    assert plan_of(loading.trending_csv_rejects).count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "job",
    [
        overlap.country_overlap_matrix,
        estimates.approx_country_overlap,
    ],
)
def test_pairwise_jobs_avoid_nested_loop_joins(plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(job)
    )
