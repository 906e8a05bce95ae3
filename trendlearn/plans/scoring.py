"""Jobs that train and save a model, then reload it to score raw image lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trendlearn.folders import exists, write_atomically
from trendlearn.images import TRAIN_ONLY
from trendlearn.operators import perceptron
from trendlearn.operators.perceptron import HIDDEN_SIZE, Perceptron
from trendlearn.operators.training import predict_null_safe
from trendlearn.operators.tree import TREE_DIMENSION, ProjectedTree
from trendlearn.runtime import cached, resolve_output_folder, ensure_parallelism
from trendlearn.sources.digit_files import parse_images
from trendlearn.sources.digits import load_labelled
from trendlearn.sources.sinks import write_table
from trendlearn.sources.tables import read_table


def score_image_lines(model_path: str, lines: DataFrame, output: str) -> DataFrame:
    """Score raw image lines with a saved tree or perceptron and write the predictions.

    A line gets a null ``prediction`` unless it has exactly one plain number per model feature.
    """
    spark = lines.sparkSession
    if exists(spark, f"{model_path}/tree"):
        tree = ProjectedTree.load(spark, model_path)
        predictions = tree.predict(
            parse_images(lines, len(tree.components.mean), pack=True)
        )
    else:
        model = Perceptron.load(model_path)
        predict = partial(perceptron.predict_with_perceptron, model)
        n_features = model.numFeatures
        predictions = predict_null_safe(
            predict, parse_images(lines, n_features), n_features
        )
    return write_table(
        predictions.select(*lines.drop("line").columns, "prediction"), output
    )


def _score_stored_lines(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    lines = ensure_parallelism(read_table(spark, data_dir, "pixel_lines"), "line_id")
    return score_image_lines(f"{output}/model", lines, f"{output}/predictions")


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dimension: int = TREE_DIMENSION,
) -> DataFrame:
    """Train and save the tree, then reload it to score every line of the raw image files."""
    output = resolve_output_folder(spark, output, "tree-scoring")
    with cached(load_labelled(spark, data_dir, TRAIN_ONLY, pack=True)) as train:
        ProjectedTree.fit(train, dimension).save(spark, f"{output}/model")
    return _score_stored_lines(spark, data_dir, output)


def mlp_saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hidden_size: int = HIDDEN_SIZE,
) -> DataFrame:
    """Train and save the perceptron, then reload it to score every line of the raw image files."""
    output = resolve_output_folder(spark, output, "perceptron-scoring")
    train = load_labelled(spark, data_dir, TRAIN_ONLY, pack=True)
    model = perceptron.fit_perceptron(train, hidden_size)
    write_atomically(spark, f"{output}/model", model.save)
    return _score_stored_lines(spark, data_dir, output)
