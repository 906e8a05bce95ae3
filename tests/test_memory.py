"""Test that per-task memory and shuffle size stay bounded as input grows, using synthetic data."""

import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from trendlearn.functions.vectors import map_batches
from trendlearn.operators import perceptron
from trendlearn.operators.pca import Components
from trendlearn.operators.sums import sum_matrices
from trendlearn.plans import ensemble, perceptrons, scoring
from trendlearn.sources import digit_files


def make_single_partition_df(spark, num_rows):
    ids_df = spark.range(0, num_rows, 1, 1).toDF("image_id")
    return ids_df.withColumn("features", F.array(F.col("image_id").cast("double")))


def test_columns_are_computed_in_bounded_batches(spark):
    result_df = map_batches(
        make_single_partition_df(spark, 5000),
        lambda batch: [pa.repeat(len(batch), len(batch))],
        "held long",
    )
    count, max_batch_size = result_df.agg(
        F.count_distinct("features"), F.max("held")
    ).first()
    assert count == 5000 and max_batch_size <= 1024


class PixelTypeCaptured(Exception):
    """Raised to abort a job at its first step and report the data type of its input features."""


@pytest.mark.parametrize(
    "job, module, step",
    [
        (ensemble.classifier_vote, ensemble, "predict_with_each"),
        (ensemble.classifier_comparison, ensemble, "predict_with_each"),
        (perceptrons.mlp_confidence_bands, perceptron, "fit_perceptron"),
        (perceptrons.mlp_model, perceptron, "fit_perceptron"),
        (perceptrons.mlp_predictions, perceptron, "fit_perceptron"),
        (perceptrons.mlp_training_curve, perceptron, "train_in_stages"),
        (scoring.mlp_saved_model_scoring, perceptron, "fit_perceptron"),
    ],
)
def test_pixels_are_packed_before_join_or_cache(
    spark, awkward_dir, monkeypatch, job, module, step
):
    def capture_pixel_type(images_df, *_):
        raise PixelTypeCaptured(dict(images_df.dtypes)["features"])

    monkeypatch.setattr(module, step, capture_pixel_type)
    with pytest.raises(PixelTypeCaptured, match="binary"):
        job(spark, awkward_dir)


def test_image_lines_are_parsed_in_bounded_batches(spark):
    lines_df = Mock(schema=spark.createDataFrame([], "line string").schema)
    digit_files.parse_images(lines_df, width=2)
    parse = lines_df.mapInArrow.call_args.args[0]
    parsed = list(
        parse([pa.record_batch({"line": [f"{n},1" for n in range(3000)] + ["?"]})])
    )
    assert max(map(len, parsed)) <= 1024
    values = pa.Table.from_batches(parsed)["features"].to_pylist()
    assert values == [[n, 1] for n in range(3000)] + [None]


def test_matrices_are_summed_in_bounded_batches(spark):
    def compute_batch_stats(batch):
        return np.array([[len(batch), len(batch) > 1024]])

    assert sum_matrices(
        make_single_partition_df(spark, 5000), compute_batch_stats, (1, 2)
    ).tolist() == [[5000, 0]]


def test_streaming_images_are_projected_in_bounded_batches(spark):
    images_df = Mock(schema=spark.createDataFrame([], "features array<int>").schema)
    Components(2, np.zeros(2), 1.0, np.ones(1), np.array([[1.0, 0.0]])).project(
        images_df
    )
    project = images_df.mapInArrow.call_args.args[0]
    pixels = [[n, 7] if n % 1500 else None for n in range(3000)]
    projected = list(project([pa.record_batch({"features": pixels})]))
    assert max(map(len, projected)) <= 1024
    values = pa.Table.from_batches(projected)["features"].to_pylist()
    assert values == [vector and vector[:1] for vector in pixels]


def test_image_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, with_cores
):
    with_cores(1)
    monkeypatch.setattr(digit_files, "LINES_PER_TASK", 100)
    line_col = F.concat("id", F.lit(",0" * 783)).alias("line")
    lines_df = spark.range(1200).select(
        F.col("id").alias("line_id"), F.lit("a").alias("split"), line_col
    )
    images_df = digit_files.number_images(lines_df)
    rows = images_df.select(
        "position", F.get("features", 0), F.spark_partition_id()
    ).collect()
    assert sorted(row[:2] for row in rows) == [(n + 1, n) for n in range(1200)]
    assert np.bincount([row[2] for row in rows]).max() < 130
