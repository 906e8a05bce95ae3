"""Compare corpus jobs with their SQL equivalents on the sample and edge-case tables."""

import pytest

from tests.compare import assert_matches_sql
from tests.llm import made_up
from trendlearn.llm import queries, queries_sql


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory, awkward_rows):
    """Write the edge-case texts as both documents and pages, each with a unique id."""
    rows = [(7 * i - 100, row[1]) for i, row in enumerate(awkward_rows)]
    return made_up.write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=made_up.table(rows),
        benchmark=made_up.table(
            made_up.make_edge_case_benchmark(), made_up.BENCHMARK_SCHEMA
        ),
        pages=made_up.table(
            [(i, None, text) for i, text in rows], made_up.PAGES_SCHEMA
        ),
    )


def test_repeated_passages(spark, data_dir):
    result = queries.repeated_passages(spark, data_dir).drop("removed")
    assert_matches_sql(result, queries_sql.DEDUPLICATED_WORDS, data_dir)


def test_benchmark_contamination(spark, data_dir):
    result = queries.benchmark_contamination(spark, data_dir)
    assert_matches_sql(result, queries_sql.BENCHMARK_HITS, data_dir)


def test_archived_pages(spark, data_dir):
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), queries_sql.ARCHIVE_INDEX, data_dir
    )
