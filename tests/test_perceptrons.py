"""Test MLP weight export, staged training, held-out accuracy and the three-model voting ensemble."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier

from tests import brute_force
from tests.compare import assert_same_rows, read_report_lines, rows_of
from trendlearn.images import TRAIN_ONLY
from trendlearn.operators import perceptron
from trendlearn.operators.training import as_ml_vectors
from trendlearn.plans import ensemble, perceptrons, scoring
from trendlearn.sources.digit_files import parse_images
from trendlearn.sources.digits import load_labelled
from trendlearn.sources.tables import read_table


def probabilities(weight_rows, pixels):
    """Run a NumPy forward pass with exported weights. Each matrix's last row (index -1) is the bias."""
    hidden_size = max(to_unit for layer, _, to_unit, _ in weight_rows if layer == 1) + 1
    layers = {
        1: np.full((785, hidden_size), np.nan),
        2: np.full((hidden_size + 1, 10), np.nan),
    }
    for layer, from_unit, to_unit, weight in weight_rows:
        layers[layer][from_unit, to_unit] = weight
    hidden = (1 + np.tanh((pixels @ layers[1][:-1] + layers[1][-1]) / 2)) / 2
    exp_logits = np.exp(hidden @ layers[2][:-1] + layers[2][-1])
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@pytest.fixture(scope="module")
def default_model(spark, sample_dir):
    return perceptron.fit_perceptron(load_labelled(spark, sample_dir, TRAIN_ONLY))


@pytest.fixture
def shared_fit(monkeypatch, sample_dir, default_model):
    """Stub the slow fit to return the shared model, asserting that jobs pass the training images."""

    def fake_fit(train_df, hidden_size=perceptron.HIDDEN_SIZE):
        expected = brute_force.read_labelled_images(sample_dir).train.ids.tolist()
        assert (
            sorted(row.image_id for row in train_df.select("image_id").collect())
            == expected
        )
        assert hidden_size == 100
        return default_model

    monkeypatch.setattr(perceptron, "fit_perceptron", fake_fit)
    monkeypatch.setattr(ensemble, "fit_perceptron", fake_fit)


def test_exported_weights_reproduce_predicted_probabilities(
    spark, sample_dir, shared_fit
):
    images = brute_force.read_labelled_images(sample_dir)
    weights = rows_of(perceptrons.mlp_model(spark, sample_dir))
    assert len(weights) == 79_510
    expected = probabilities(weights, images.points)

    rows = sorted(perceptrons.mlp_predictions(spark, sample_dir).collect())
    assert [row[:3] for row in rows] == list(
        zip(images.ids, images.splits, images.labels)
    )
    assert np.allclose([row.probabilities for row in rows], expected, rtol=0, atol=1e-9)
    assert [row.prediction for row in rows] == expected.argmax(axis=1).tolist()
    assert (
        np.mean([row.prediction == row.label for row in rows if row.split == "test"])
        >= 0.55
    )


def test_predictions_are_independent_of_core_count_and_file_layout(
    spark, sample_dir, rearranged_dir, default_model, with_cores
):
    expected_df = perceptron.predict_with_perceptron(
        default_model, load_labelled(spark, sample_dir)
    )
    with_cores(1)
    actual_df = perceptrons.mlp_predictions(spark, rearranged_dir)
    assert sorted(rows_of(actual_df)) == sorted(rows_of(expected_df.drop("logits")))


def test_saved_model_predictions_match_fitted_model(
    spark, sample_dir, tmp_path, shared_fit, default_model
):
    scored = rows_of(scoring.mlp_saved_model_scoring(spark, sample_dir, str(tmp_path)))
    assert brute_force.check_coverage_and_get_accuracy(scored, sample_dir) >= 0.55
    valid_df = parse_images(read_table(spark, sample_dir, "pixel_lines")).dropna()
    fitted_predictions = rows_of(
        perceptron.predict_with_perceptron(default_model, valid_df)
    )
    assert {row[:3] for row in fitted_predictions} < set(scored)


def test_batch_scoring_matches_model_predictions(spark, sample_dir, default_model):
    images_df = load_labelled(spark, sample_dir, pack=True)
    columns = ["image_id", "prediction"]
    batched_df = perceptron.predict_with_each_size([default_model], images_df).select(
        columns
    )
    expected_df = perceptron.predict_with_perceptron(default_model, images_df).select(
        columns
    )
    assert sorted(rows_of(batched_df)) == sorted(rows_of(expected_df))


def test_packed_image_scoring_matches_spark_ml_without_vector_conversion(
    spark, sample_dir, default_model, monkeypatch
):
    images_df = load_labelled(spark, sample_dir, pack=True)
    spark_ml_rows = (
        default_model.transform(as_ml_vectors(images_df)).drop("features").collect()
    )
    expected = {row.image_id: row for row in spark_ml_rows}
    monkeypatch.setattr(perceptron, "as_ml_vectors", None)
    duplicated_df = images_df.union(images_df).repartition(3)
    rows = sorted(
        perceptron.predict_with_perceptron(default_model, duplicated_df).collect()
    )
    assert len(rows) == 2 * len(expected) and rows[::2] == rows[1::2]
    for row in rows[::2]:
        assert row.prediction == expected[row.image_id].prediction
        assert np.allclose(
            row.probabilities, expected[row.image_id].probability, rtol=0, atol=1e-9
        )
        assert np.allclose(
            row.logits, expected[row.image_id].rawPrediction, rtol=0, atol=1e-9
        )


def test_scoring_does_not_reread_input_files(spark, sample_dir, shared_fit):
    assert perceptrons.mlp_predictions(spark, sample_dir).inputFiles() == []


def test_confidence_bands(spark, sample_dir, shared_fit):
    bands = defaultdict(list)
    for row in perceptrons.mlp_predictions(spark, sample_dir).collect():
        confidence = min(int(max(row.probabilities) * 10), 9) / 10
        bands[row.split, confidence].append(row.prediction == row.label)
    expected = [
        (*band, len(hits), sum(hits), np.mean(hits) * 100)
        for band, hits in bands.items()
    ]
    assert_same_rows(
        rows_of(perceptrons.mlp_confidence_bands(spark, sample_dir)), expected
    )


def test_size_sweep_from_raw_lines(spark, sample_dir, tmp_path):
    dataset = brute_force.read_labelled_set(sample_dir)
    result_df = perceptrons.mlp_size_sweep_job(spark, sample_dir, str(tmp_path))
    metrics = {row[:2]: row for row in result_df.collect()}
    expected_lines = []
    for size in (50, 75, 100):
        for split, split_images in (("train", dataset.train), ("test", dataset.test)):
            row = metrics.pop((size, split))
            assert (row.n_weights, row.n_images) == (795 * size + 10, len(split_images))
            assert row.accuracy == row.n_correct / row.n_images * 100 >= 55
            accuracy_text = f"{split.title()} accuracy is {row.accuracy:.2f}%"
            expected_lines.append(f"Hidden layer size {size}: {accuracy_text}")
    assert not metrics
    assert read_report_lines(tmp_path / "report") == expected_lines


def test_staged_training_resumes_and_loss_never_increases(spark, sample_dir, tmp_path):
    def get_checkpoint_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("stage-[12]/**/part-*")
        }

    partial_curve = rows_of(
        perceptrons.mlp_training_curve(spark, sample_dir, str(tmp_path), stages=2)
    )
    mtimes = get_checkpoint_mtimes()
    curve = sorted(
        perceptrons.mlp_training_curve(spark, sample_dir, str(tmp_path)).collect()
    )
    assert (
        curve[:4] == sorted(partial_curve)
        and mtimes
        and get_checkpoint_mtimes() == mtimes
    )

    losses = [row.loss for row in curve if row.split == "train"]
    assert (
        len(losses) == 5
        and losses == sorted(losses, reverse=True)
        and losses[4] < losses[1]
    )

    test_set = brute_force.read_labelled_images(sample_dir).test
    saved_model = perceptron.Perceptron.load(f"{tmp_path}/stage-5/model")
    class_probs = probabilities(
        rows_of(perceptron.weight_table(spark, saved_model)), test_set.points
    )
    loss = -np.log(class_probs[np.arange(len(test_set)), test_set.labels]).mean()
    accuracy = (class_probs.argmax(axis=1) == test_set.labels).mean() * 100
    assert_same_rows(
        [tuple(curve[-2])], [(5, "test", len(test_set), loss, accuracy)], 1e-9
    )
    assert accuracy >= 55


def test_stage_that_increases_loss_is_discarded(
    spark, awkward_dir, tmp_path, monkeypatch
):
    images_df = load_labelled(spark, awkward_dir)
    perceptron.train_in_stages(
        images_df, str(tmp_path), stages=1, iterations=5, hidden_size=3
    )
    # Force a worse second stage by disabling the warm start and running zero iterations.
    monkeypatch.setattr(
        MultilayerPerceptronClassifier, "setInitialWeights", lambda *_: None
    )
    curve_df = perceptron.train_in_stages(
        images_df, str(tmp_path), stages=2, iterations=0, hidden_size=3
    )
    first, second = (
        rows_of(curve_df.where(f"stage = {stage}").drop("stage")) for stage in (1, 2)
    )
    assert len(first) == 2 and sorted(first) == sorted(second)


def test_ensemble_votes_and_metrics_match_brute_force(spark, sample_dir, shared_fit):
    images = brute_force.read_labelled_images(sample_dir)
    votes = sorted(ensemble.classifier_vote(spark, sample_dir).collect())
    assert [row[:2] for row in votes] == list(zip(images.test.ids, images.test.labels))
    assert [row[2] for row in votes] == brute_force.knn_predictions(
        images, 50, 5
    ).tolist()
    assert [row[5:] for row in votes] == [
        brute_force.majority_vote(row[2:5])[:2] for row in votes
    ]
    assert {row.votes for row in votes} == {1, 2, 3}

    expected = []
    for model, min_accuracy in (("knn", 0.6), ("tree", 0.35), ("mlp", 0.55)):
        predictions = np.array([row[f"{model}_prediction"] for row in votes])
        assert (predictions == images.test.labels).mean() >= min_accuracy
        for label, tp, fp, fn, *metrics in brute_force.class_scores(
            images.test.labels, predictions
        ):
            expected.append((model, label, tp + fn, tp, fp, fn, *metrics))
    assert_same_rows(
        rows_of(ensemble.classifier_comparison(spark, sample_dir)), expected
    )


@pytest.fixture
def passes(monkeypatch):
    """Record the loss of each gradient pass over the blocks of a large training set."""
    losses = []
    original_fn = perceptron.loss_and_gradient

    def record_loss(*args):
        loss, gradient = original_fn(*args)
        losses.append(loss)
        return loss, gradient

    monkeypatch.setattr(perceptron, "loss_and_gradient", record_loss)
    monkeypatch.setattr("trendlearn.operators.gradients._PARTITION_STEP", 3)
    return losses


def make_separable_df(spark, num_rows=384):
    rng = np.random.default_rng(0)
    labels = np.arange(num_rows) % 10
    points = rng.integers(0, 3, (num_rows, 12)) + 4.0 * np.eye(12)[labels]
    points[:, -1], points[0], points[1, 0] = 0, 0, -0.5
    rows = zip(range(num_rows), ["train"] * num_rows, labels.tolist(), points.tolist())
    schema = "image_id long, split string, label int, features array<double>"
    return spark.createDataFrame(list(rows), schema)


def test_large_dataset_training_matches_spark_ml(spark, monkeypatch, passes):
    train_df = make_separable_df(spark)
    expected_models = perceptron.fit_perceptrons(train_df, [4, 7], 12)
    assert not passes
    monkeypatch.setattr(perceptron, "SMALL_SET_VALUES", 0)
    for model, expected in zip(
        perceptron.fit_perceptrons(train_df, [4, 7], 12), expected_models
    ):
        assert np.allclose(
            model.weights.toArray(), expected.weights.toArray(), rtol=0, atol=1e-3
        )
    assert len(passes) >= 2 * 13


def test_large_dataset_staged_training_resumes_from_saved_weights(
    spark, tmp_path, monkeypatch, passes
):
    monkeypatch.setattr(perceptron, "SMALL_SET_VALUES", 0)
    monkeypatch.setattr(perceptron, "predict_with_perceptron", None)
    images_df = make_separable_df(spark, 301)
    first = perceptron.train_in_stages(
        images_df, str(tmp_path), 1, 3, hidden_size=4
    ).first()
    passes.clear()
    second = max(
        perceptron.train_in_stages(
            images_df, str(tmp_path), 2, 3, hidden_size=4
        ).collect()
    )
    assert [passes[0], passes[-1]] == pytest.approx([first.loss, second.loss], rel=1e-6)
    assert second.n_images == 301 and second.loss < first.loss
