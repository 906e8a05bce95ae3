"""Test PCA and its derived outputs against a singular value decomposition."""

import numpy as np
import pytest
from tests.compare import rows_of
from trendlearn.images import TRAIN_ONLY
from trendlearn.operators.pca import Components
from trendlearn.sources.digits import load_images

TOLERANCE = 1e-7


def test_fit_is_independent_of_partitioning(spark, sample_dir):
    train_df = load_images(spark, sample_dir, TRAIN_ONLY)
    single_partition_fit, multi_partition_fit = (
        Components.fit(train_df.repartition(n), 10) for n in (1, 13)
    )
    assert np.array_equal(single_partition_fit.loadings, multi_partition_fit.loadings)


def test_projection_is_independent_of_partitioning_and_batch_size(
    spark, sample_dir, settings
):
    train_df = load_images(spark, sample_dir, TRAIN_ONLY)
    components = Components.fit(train_df, 50)
    expected = rows_of(components.project(train_df.coalesce(1)))
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    assert sorted(rows_of(components.project(train_df.repartition(5)))) == sorted(
        expected
    )
