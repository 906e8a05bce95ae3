import zlib
from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from trendlearn.llm import offsets, queries, sharding
from trendlearn.llm.sharding import shuffle_into_shards, write_shards


def assert_balanced_and_contiguous(rows, num_shards):
    assignments = sorted((row.slot, row.shard) for row in rows)
    assert assignments == [divmod(n, num_shards) for n in range(len(rows))]


def test_sample_documents(spark, sample_dir, sample):
    result = queries.shard_assignment(spark, sample_dir).collect()
    assert_balanced_and_contiguous(result, 24)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text, *_ in sample("documents")
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in result], expected)
    correlations = np.corrcoef(
        [(row.doc_id, row.shard, row.slot) for row in result], rowvar=False
    )
    assert abs(correlations[0, 1:]).max() < 0.12


@pytest.mark.parametrize("rows_per_key", [100, 2])
def test_edge_case_sharding_is_independent_of_row_order_and_partitioning(
    frame, awkward_rows, as_on_a_cluster, monkeypatch, rows_per_key
):
    monkeypatch.setattr(offsets, "MAX_ROWS_PER_KEY", rows_per_key)
    docs = frame(awkward_rows, partitions=1)
    result = shuffle_into_shards(docs.withColumn("shard", F.lit("old")), 7).collect()
    assert_balanced_and_contiguous(result, 7)
    assert_same_rows([row[:-2] for row in result], rows_of(docs))
    rerun_df = shuffle_into_shards(frame(awkward_rows[::-1], partitions=5), 7)
    assert_same_rows(rows_of(rerun_df), [tuple(row) for row in result])
    assert set(shuffle_into_shards(docs, 7, seed=1).collect()) != set(result)


def test_salting_splits_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(offsets, "MAX_ROWS_PER_KEY", 2)
    df = spark.createDataFrame(
        [(1, "hot")] * 50 + [(2, "twice")] * 2, "key long, text string"
    )
    counts_df = offsets.salt_hot_keys(df).groupBy("key", "text").count().drop("key")
    assert_same_rows(rows_of(counts_df), [("hot", 1)] * 50 + [("twice", 2)])


@pytest.mark.parametrize("count, shards", [(0, 24), (1, 24), (5, 1)])
def test_few_rows_or_one_shard(frame, count, shards):
    result = shuffle_into_shards(
        frame([(n, "same") for n in range(count)]), shards
    ).collect()
    assert len(result) == count
    assert_balanced_and_contiguous(result, shards)


@pytest.mark.parametrize(
    "draws, marked, population", [(5, 4, 12), (9, 8, 10), (900, 700, 2000)]
)
def test_samples_follow_hypergeometric_distribution(spark, draws, marked, population):
    param_cols = (F.lit(n).cast("long") for n in (draws, marked, population))
    samples_df = spark.range(4000).select(
        sharding.hypergeometric(*param_cols, F.col("id"))
    )
    counts = Counter(k for (k,) in rows_of(samples_df))
    combinations = [
        comb(marked, k) * comb(population - marked, draws - k) for k in range(draws + 1)
    ]
    assert all(combinations[k] for k in counts)
    errors = [
        counts[k] / 4000 - n / comb(population, draws)
        for k, n in enumerate(combinations)
    ]
    assert abs(np.cumsum(errors)).max() < 0.03


def test_communication_matrix_has_exact_marginals_and_uniform_shuffle_variance(spark):
    sizes = [100 + n for n in range(127)]
    quotas = [10_000, 7_000, 3_701]
    counts_df = spark.createDataFrame(
        list(enumerate(sizes)), "partition long, count long"
    )
    rows = dict(rows_of(sharding.communication_matrix(counts_df, 7, quotas, seed=0)))
    matrix = np.array([rows[partition] for partition in range(128)])
    assert (
        matrix.sum(axis=1).tolist() == [*sizes, 0]
        and matrix.sum(axis=0).tolist() == quotas
    )
    expected = np.outer(sizes, quotas) / sum(sizes)
    chi_square = ((matrix[:-1] - expected) ** 2 / expected).sum()
    degrees_of_freedom = 126 * 2
    assert chi_square == pytest.approx(degrees_of_freedom, rel=0.3)


def test_shard_files_are_sorted_by_slot(frame, tmp_path):
    docs = frame([(n, "a") for n in range(50)])
    write_shards(shuffle_into_shards(docs, 3), str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    slots = [slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()]
    assert slots == list(range(17))
