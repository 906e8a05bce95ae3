"""Jobs that classify digit images with multilayer perceptrons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.functions.reports import HIDDEN_SIZE_LINE, render
from trendlearn.images import TRAIN_ONLY, train_split
from trendlearn.operators import perceptron
from trendlearn.operators.metrics import accuracy, accuracy_by_confidence
from trendlearn.operators.perceptron import HIDDEN_SIZE, ITERATIONS
from trendlearn.runtime import cached, checkpoint, resolve_output_folder
from trendlearn.sources.digit_files import DigitFiles
from trendlearn.sources.digits import load_labelled
from trendlearn.sources.sinks import write_ordered_lines

HIDDEN_SIZES = (50, 75, 100)


def write_size_sweep_report(
    files: DigitFiles,
    output: str,
    hidden_sizes: Sequence[int],
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Fit one perceptron per hidden size on raw digit files and write ``audit`` and ``report``."""
    hidden_sizes = sorted(set(hidden_sizes))
    images = files.model_input(f"{output}/audit")
    models = perceptron.fit_perceptrons(train_split(images), hidden_sizes, iterations)
    predictions = perceptron.predict_with_each_size(models, images)
    weight_counts = F.lit([len(model.weights) for model in models])
    n_weights = F.map_from_arrays(F.lit(hidden_sizes), weight_counts)[
        F.col("hidden_size")
    ]
    scores = accuracy(predictions, ["hidden_size", "split"]).withColumn(
        "n_weights", n_weights
    )
    scores = checkpoint(scores)
    report = scores.withColumn(
        "line", render(HIDDEN_SIZE_LINE, split_name=F.initcap("split"))
    )
    write_ordered_lines(report, f"{output}/report", ["hidden_size", F.desc("split")])
    return scores.select(
        "hidden_size", "split", "n_weights", "n_images", "n_correct", "accuracy"
    )


def mlp_size_sweep_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hidden_sizes: Sequence[int] = HIDDEN_SIZES,
) -> DataFrame:
    """Report training and test accuracy per hidden layer size from raw image and label lines."""
    output = resolve_output_folder(spark, output, "perceptron-report")
    return write_size_sweep_report(
        DigitFiles.from_tables(spark, data_dir), output, hidden_sizes
    )


def mlp_model(
    spark: SparkSession, data_dir: str, hidden_size: int = HIDDEN_SIZE
) -> DataFrame:
    """Fit a perceptron and return one row per weight, so the model can be applied elsewhere."""
    train = load_labelled(spark, data_dir, TRAIN_ONLY, pack=True)
    return perceptron.weight_table(spark, perceptron.fit_perceptron(train, hidden_size))


def mlp_predictions(
    spark: SparkSession, data_dir: str, hidden_size: int = HIDDEN_SIZE
) -> DataFrame:
    """Return the predicted digit and class probabilities for every training and test image."""
    images = checkpoint(load_labelled(spark, data_dir, pack=True))
    model = perceptron.fit_perceptron(train_split(images), hidden_size)
    return perceptron.predict_with_perceptron(model, images).drop("logits")


def mlp_confidence_bands(
    spark: SparkSession, data_dir: str, bands: int = 10
) -> DataFrame:
    """Compute accuracy per confidence bin, to decide which predictions need manual review.

    Predictions are binned by the predicted digit's probability; ``confidence`` is the lower bound.
    """
    return accuracy_by_confidence(mlp_predictions(spark, data_dir), bands, ["split"])


def mlp_training_curve(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stages: int = 5,
    iterations: int = 20,
) -> DataFrame:
    """Return loss and accuracy after each training stage. Pass the same ``output`` to resume."""
    output = resolve_output_folder(spark, output, "perceptron-stages")
    with cached(load_labelled(spark, data_dir, pack=True)) as images:
        return perceptron.train_in_stages(images, output, stages, iterations)
