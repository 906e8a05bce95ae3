"""Test k-NN search, voting and metrics against a brute-force NumPy implementation."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.brute_force import knn_predictions, read_labelled_images
from tests.compare import assert_same_rows, rows_of, run_sql
from trendlearn.plans import incremental


def make_vectors_df(spark, points, labels=None):
    columns = {
        "image_id": range(len(points)),
        "features": np.asarray(points, float).tolist(),
    }
    return spark.createDataFrame(
        pa.table(columns | ({"label": labels} if labels else {}))
    )


def test_streaming_classification_includes_unlabelled_and_malformed_images(
    spark, data_dir
):
    labelled = read_labelled_images(data_dir)
    test_set = (
        brute_force.read_all_images(data_dir).projected(50, fitted_on=labelled).test
    )
    neighbour_labels = brute_force.neighbour_labels(
        test_set, labelled.projected(50).train, 5
    )
    null_predictions = run_sql(
        "SELECT image_id, NULL FROM digit_images WHERE split = 'test'", data_dir
    )
    expected = dict(rows_of(null_predictions))
    expected |= {
        image_id: brute_force.majority_vote(votes)[0]
        for image_id, votes in zip(test_set.ids.tolist(), neighbour_labels)
    }
    actual = rows_of(incremental.stream_knn_classify(spark, data_dir))
    assert_same_rows(actual, list(expected.items()))


def score_lines(labels, predictions):
    lines = [
        f"The accuracy is {(labels == predictions).sum() / len(labels) * 100:.2f}%"
    ]
    for label, *_, precision, recall, f1 in brute_force.class_scores(
        labels, predictions
    ):
        metrics = f"Precision is {precision:.2f}. Recall is {recall:.2f}, f1 score is {f1:.2f}"
        lines.append(f"the label is {label}. {metrics}")
    return lines


def count_correct(labels, neighbour_labels, k):
    return int(
        sum(
            labels
            == [brute_force.majority_vote(votes[:k])[0] for votes in neighbour_labels]
        )
    )
