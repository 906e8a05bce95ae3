"""Jobs that compare and ensemble the three classifiers on the same test images."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.images import held_out_split, train_split
from trendlearn.operators.metrics import class_scores
from trendlearn.operators.pca import truncate_components, reduce_images
from trendlearn.operators.perceptron import fit_perceptron, predict_with_perceptron
from trendlearn.operators.tree import TREE_DIMENSION, fit_tree, predict_with_tree
from trendlearn.operators.voting import majority_of_three
from trendlearn.plans.knn import KNN_DIMENSION, KNN_NEIGHBOURS, classify_held_out
from trendlearn.runtime import cached, checkpoint, map_concurrently
from trendlearn.sources.digits import load_labelled


def _predict_from_components(images: DataFrame) -> dict[str, DataFrame]:
    projected = reduce_images(images, max(KNN_DIMENSION, TREE_DIMENSION))
    tree_input = truncate_components(projected, TREE_DIMENSION)
    return {
        "knn": classify_held_out(
            truncate_components(projected, KNN_DIMENSION), KNN_NEIGHBOURS
        ),
        "tree": predict_with_tree(
            fit_tree(train_split(tree_input)), held_out_split(tree_input)
        ),
    }


def _predict_from_pixels(images: DataFrame) -> dict[str, DataFrame]:
    model = fit_perceptron(train_split(images))
    return {"mlp": predict_with_perceptron(model, held_out_split(images))}


def predict_with_each(images: DataFrame) -> dict[str, DataFrame]:
    """Return ``image_id, label, prediction`` on the test split for ``knn``, ``tree`` and ``mlp``.

    The k-NN and tree models share one PCA projection and run concurrently with MLP training.
    """
    with cached(images):

        def run_predictor(predict) -> dict[str, DataFrame]:
            return {
                name: checkpoint(predictions.select("image_id", "label", "prediction"))
                for name, predictions in predict(images).items()
            }

        pca_results, pixel_results = map_concurrently(
            images.sparkSession,
            run_predictor,
            [_predict_from_components, _predict_from_pixels],
        )
    return pca_results | pixel_results


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each classifier."""
    images = load_labelled(spark, data_dir, pack=True)
    metrics = (
        class_scores(predictions).select(F.lit(name).alias("model"), "*")
        for name, predictions in predict_with_each(images).items()
    )
    return reduce(DataFrame.unionByName, metrics)


def classifier_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifiers' majority vote for each test image, showing where they disagree."""
    return majority_of_three(
        predict_with_each(load_labelled(spark, data_dir, pack=True))
    )
