"""Tests for the corpus CLI. The email address in the test documents is synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.llm import made_up
from trendlearn.llm.__main__ import main


@pytest.mark.parametrize(
    "command, column, expected",
    [
        ("sanitise", "text", ["ask <email>", "what is two"]),
        ("drop_contaminated", "doc_id", [1]),
        ("benchmark_contamination", "n_hit", [0, 2]),
        ("packed_token_segments", "piece", [0, 0]),
    ],
)
def test_command_writes_result(spark, tmp_path, command, column, expected):
    documents = made_up.table([(1, "ask ana@example.com"), (2, "what is two")])
    benchmark = made_up.table([(1, "What is?")], made_up.BENCHMARK_SCHEMA)
    data_dir = made_up.write_tables(tmp_path, documents=documents, benchmark=benchmark)
    main([command, data_dir, str(tmp_path / "out")])
    assert (
        pq.read_table(tmp_path / "out/result").sort_by("doc_id")[column].to_pylist()
        == expected
    )
