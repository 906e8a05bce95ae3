from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from trendlearn.llm.repeats import (
    collapse_duplicates,
    estimate_partitions_and_skew,
    expand_duplicates,
)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], (1, False)),
        ([(1, "x" * 2000), (2, "x" * 2000), (3, None), (3, None)], (5, False)),
        ([(1, "x" * 600)] * 2, (2, True)),
        ([(None, None)] * 20, (2, True)),
    ],
)
def test_reports_skew_only_for_duplicate_ids(frame, rows, expected):
    assert estimate_partitions_and_skew(frame(rows), 1000) == expected


def test_expanded_duplicates_are_numbered_and_balanced_across_partitions(frame):
    counts = {(1, "often"): 10_007, (None, None): 3, (1, "once"): 1}
    docs = frame(list(Counter(counts).elements())).select("doc_id", "text")
    actual = rows_of(
        expand_duplicates(collapse_duplicates(docs), 8).withColumn(
            "task", F.spark_partition_id()
        )
    )
    expected = [
        (*row, copy_index)
        for row, count in counts.items()
        for copy_index in range(count)
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 4
