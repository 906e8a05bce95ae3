"""Multilayer perceptrons with one sigmoid hidden layer and a softmax output, on unscaled pixels."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel as Perceptron,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.folders import exists, write_atomically
from trendlearn.functions.descent import minimise
from trendlearn.functions.numbers import percent
from trendlearn.functions.vectors import (
    compute_vector_stats,
    map_batches,
    pack_features,
    to_arrays,
    to_matrix,
)
from trendlearn.images import CLASSES, train_split
from trendlearn.operators.gradients import (
    cached_stacks,
    unpack_layers,
    loss_and_gradient,
    sigmoid,
)
from trendlearn.operators.training import SEED, as_ml_vectors, prepare_training_data
from trendlearn.runtime import cached, checkpoint, map_concurrently

HIDDEN_SIZE = 100
ITERATIONS = 100
BLOCK_SIZE = 128
# Datasets with up to this many values (rows times width) use Spark ML's own gradient aggregation.
SMALL_SET_VALUES = 2**25


def _build_estimator(
    width: int, hidden_size: int, iterations: int
) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(
        layers=[width, hidden_size, CLASSES],
        maxIter=iterations,
        blockSize=BLOCK_SIZE,
        seed=SEED,
    )


@contextmanager
def _training_context(
    train: DataFrame,
) -> Iterator[tuple[int, Callable[..., Perceptron]]]:
    """Prepare ``train`` once; yield its feature count and a function to fit estimators on it."""
    with cached(
        pack_features(train.select("image_id", "label", "features"))
    ) as packed_df:
        stats = compute_vector_stats(packed_df)
        if stats.count * stats.width <= SMALL_SET_VALUES:
            prepared_df, _ = prepare_training_data(packed_df)
            yield stats.width, lambda estimator: estimator.fit(prepared_df)
            return
        sample_df = as_ml_vectors(checkpoint(packed_df.limit(1)))
        with cached_stacks(packed_df, stats) as blocks:
            packed_df.unpersist()

            def fit(estimator: MultilayerPerceptronClassifier) -> Perceptron:
                # With maxIter=0, Spark ML returns a model with the seeded or supplied weights.
                initial_weights = estimator.fit(
                    sample_df, {estimator.maxIter: 0}
                ).weights.toArray()
                objective = partial(loss_and_gradient, blocks, estimator.getLayers())
                weights = Vectors.dense(
                    minimise(objective, initial_weights, estimator.getMaxIter())
                )
                return estimator.fit(
                    sample_df, {estimator.maxIter: 0, estimator.initialWeights: weights}
                )

            yield stats.width, fit


def fit_perceptron(
    train: DataFrame, hidden_size: int = HIDDEN_SIZE, iterations: int = ITERATIONS
) -> Perceptron:
    """Fit a single perceptron with L-BFGS."""
    return fit_perceptrons(train, [hidden_size], iterations)[0]


def fit_perceptrons(
    train: DataFrame, hidden_sizes: Sequence[int], iterations: int = ITERATIONS
) -> list[Perceptron]:
    """Fit one perceptron per hidden size concurrently, sharing the prepared training data."""
    if not hidden_sizes or min(hidden_sizes) < 1:
        raise ValueError("give one or more hidden sizes of at least 1")
    with _training_context(train) as (width, fit):
        estimators = [
            _build_estimator(width, size, iterations) for size in hidden_sizes
        ]
        return map_concurrently(train.sparkSession, fit, estimators)


def predict_with_perceptron(model: Perceptron, rows: DataFrame) -> DataFrame:
    """Replace ``features`` with ``prediction`` and per-class ``probabilities`` and ``logits``.

    Vectors are scored in their stored format, whereas ``transform`` needs them upcast in the JVM.
    """
    layers = _get_layer_weights(model)

    def predict_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        # Multiply each vector separately so that scores do not depend on position in the batch.
        logits = _logits(layers, to_matrix(batch["features"])[:, None])[:, 0]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        return [
            pa.array(probs.argmax(axis=1), pa.int32()),
            to_arrays(probs),
            to_arrays(logits),
        ]

    prediction_schema = (
        "prediction int, probabilities array<double>, logits array<double>"
    )
    return map_batches(rows, predict_batch, prediction_schema, drop="features")


def _get_layer_weights(model: Perceptron) -> list[np.ndarray]:
    return unpack_layers(model.weights.toArray(), model.getLayers())


def _logits(layers: list[np.ndarray], vectors: np.ndarray) -> np.ndarray:
    hidden, output = layers
    return sigmoid(vectors @ hidden[:-1] + hidden[-1]) @ output[:-1] + output[-1]


def predict_with_each_size(models: Sequence[Perceptron], rows: DataFrame) -> DataFrame:
    """Replace ``features`` with a ``prediction`` per ``hidden_size``, for all models in one pass.

    Scoring is vectorised per batch, whereas ``transform`` handles one row and one model at a time.
    """
    model_weights = [_get_layer_weights(model) for model in models]

    def predict_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        vectors = to_matrix(batch["features"])
        predictions = [
            _logits(layers, vectors).argmax(axis=1) for layers in model_weights
        ]
        return [to_arrays(np.column_stack(predictions).astype(np.int32))]

    by_size = F.map_from_arrays(
        F.lit([model.getLayers()[1] for model in models]), "digits"
    )
    scored = map_batches(rows, predict_batch, "digits array<int>", drop="features")
    return scored.select(
        "*", F.explode(by_size).alias("hidden_size", "prediction")
    ).drop("digits")


def weight_table(spark: SparkSession, model: Perceptron) -> DataFrame:
    """Return the weights as ``layer, from_unit, to_unit, weight``; ``from_unit`` -1 is the bias."""
    layer_tables = []
    for layer, weights in enumerate(_get_layer_weights(model), start=1):
        from_unit, to_unit = np.indices(weights.shape, dtype=np.int32).reshape(2, -1)
        columns = {
            "layer": np.full_like(to_unit, layer),
            "from_unit": np.where(from_unit == len(weights) - 1, -1, from_unit),
            "to_unit": to_unit,
            "weight": weights.ravel(),
        }
        layer_tables.append(pa.table(columns))
    return spark.createDataFrame(pa.concat_tables(layer_tables))


def loss_and_accuracy(model: Perceptron, images: DataFrame) -> DataFrame:
    """Compute ``n_images``, mean cross-entropy ``loss`` and ``accuracy`` for each split."""
    layers = _get_layer_weights(model)

    def predict_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        logits = _logits(layers, to_matrix(batch["features"]))
        return [pa.array(logits.argmax(axis=1), pa.int32()), to_arrays(logits)]

    # Use log-sum-exp on the logits: a probability can underflow to 0 and make the loss infinite.
    max_logit = F.array_max("logits")
    sum_exp = F.aggregate(
        "logits", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    loss = F.log(sum_exp) + (max_logit - F.get("logits", "label"))
    n_correct = F.count_if(F.col("prediction") == F.col("label"))
    return (
        map_batches(
            images,
            predict_batch,
            "prediction int, logits array<double>",
            drop="features",
        )
        .groupBy("split")
        .agg(
            F.count("*").alias("n_images"),
            F.avg(loss).alias("loss"),
            percent(n_correct, F.count("*")).alias("accuracy"),
        )
    )


def train_in_stages(
    images: DataFrame,
    folder: str,
    stages: int,
    iterations: int,
    hidden_size: int = HIDDEN_SIZE,
) -> DataFrame:
    """Train in ``stages`` of ``iterations`` and return ``loss_and_accuracy`` for each ``stage``.

    Each stage warm-starts from the previous weights and reverts to them if the training loss
    increases. Its model and metrics are written together atomically, so a rerun resumes after the
    last completed stage in ``folder``.
    """
    spark = images.sparkSession
    paths = [f"{folder}/stage-{stage}" for stage in range(1, stages + 1)]
    completed_paths = [path for path in paths if exists(spark, path)]
    model = metrics = None
    if completed_paths:
        model = Perceptron.load(f"{completed_paths[-1]}/model")
        metrics = spark.read.parquet(f"{completed_paths[-1]}/scores")
    with _training_context(train_split(images)) as (width, fit):
        for stage in range(len(completed_paths) + 1, stages + 1):
            estimator = _build_estimator(width, hidden_size, iterations)
            if model is not None:
                estimator.setInitialWeights(model.weights)
            candidate = fit(estimator)
            candidate_metrics = checkpoint(loss_and_accuracy(candidate, images))
            if model is None or _train_loss(candidate_metrics) <= _train_loss(metrics):
                model, metrics = candidate, candidate_metrics
            _save_stage(
                paths[stage - 1], model, metrics.withColumn("stage", F.lit(stage))
            )
    learning_curve = spark.read.parquet(*(f"{path}/scores" for path in paths))
    return learning_curve.select("stage", "split", "n_images", "loss", "accuracy")


def _train_loss(metrics: DataFrame) -> float:
    return train_split(metrics).first()["loss"]


def _save_stage(path: str, model: Perceptron, metrics: DataFrame) -> None:
    def write(staging_path: str) -> None:
        model.save(f"{staging_path}/model")
        metrics.write.parquet(f"{staging_path}/scores")

    write_atomically(metrics.sparkSession, path, write)
