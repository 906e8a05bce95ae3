"""Command-line interface for building reports from raw CSV files and running jobs on tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from trendlearn.operators.growth import SURGE_THRESHOLD_PCT
from trendlearn.operators.overlap import validate_country_pair
from trendlearn.operators.perceptron import ITERATIONS
from trendlearn.operators.tree import TREE_DIMENSION
from trendlearn.plans import (
    ensemble,
    estimates,
    features,
    forecasts,
    growth,
    incremental,
    knn,
    loading,
    overlap,
    perceptrons,
    scoring,
    trees,
)
from trendlearn.runtime import build_session
from trendlearn.sources.digit_files import LABEL_PARSERS, DigitFiles
from trendlearn.sources.text_files import read_lines, stream_lines
from trendlearn.streaming.ingest import CsvFolderIngest

_JOB_MODULES = (
    loading,
    overlap,
    growth,
    forecasts,
    estimates,
    features,
    knn,
    trees,
    perceptrons,
    scoring,
    ensemble,
    incremental,
)
_DIGIT_FILE_ARGS = ("train_images", "train_labels", "test_images", "test_labels")


def get_table_jobs() -> dict[str, Callable]:
    """Return the jobs that run on a data directory, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]


def _read_digit_files(spark: SparkSession, args: argparse.Namespace) -> DigitFiles:
    paths = (getattr(args, name) for name in _DIGIT_FILE_ARGS)
    return DigitFiles.from_csv(spark, *paths, labels=getattr(args, "labels", "digits"))


def _print_report(spark: SparkSession, output_dir: str) -> None:
    for row in read_lines(spark, f"{output_dir}/report").orderBy("line_id").collect():
        print(row["line"])


def _overlap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the share of one country's trending videos that also trend in another, by category."""
    overlap.write_overlap_report(
        read_lines(spark, args.input), args.output, args.countries
    )


def _growth(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the videos whose views surged between their first and second appearance."""
    lines_df = read_lines(spark, args.input)
    growth.write_growth_report_from_csv(
        lines_df, args.output, args.threshold, args.text_order
    )


def _load_trending(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load trending CSV files into a table and quarantine invalid lines."""
    loading.store_trending_lines(read_lines(spark, args.input), args.output)


def _load_digits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join image and label files by line position into a labelled table."""
    loading.store_labelled_set(_read_digit_files(spark, args), args.output)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the trending CSV files added to a directory since the last run."""
    counts_df = CsvFolderIngest(spark, args.output).catch_up(
        stream_lines(spark, args.input)
    )
    counts_df.orderBy(F.desc("file_name")).show(truncate=False)


def _import_trending(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import trending CSV files as input tables for the 'run' command."""
    loading.import_trending_files(read_lines(spark, args.input), args.data_dir)


def _import_digits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import image and label files as input tables for the 'run' command."""
    loading.import_digit_files(_read_digit_files(spark, args), args.data_dir)


def _knn(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run k-NN classification on principal components and report per-class metrics."""
    knn.write_knn_report(
        _read_digit_files(spark, args), args.output, args.dimension, args.k
    )
    _print_report(spark, args.output)


def _tree(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save a decision tree on principal components, and report its accuracy."""
    trees.write_tree_report(_read_digit_files(spark, args), args.output, args.dimension)
    _print_report(spark, args.output)


def _mlp(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a multilayer perceptron for each hidden layer size and report its accuracy."""
    files = _read_digit_files(spark, args)
    perceptrons.write_size_sweep_report(
        files, args.output, args.hidden_sizes, args.iterations
    )
    _print_report(spark, args.output)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict a label for each line of an image file using a saved tree or perceptron."""
    scoring.score_image_lines(args.model, read_lines(spark, args.images), args.output)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on a directory of Parquet tables, and show or save its result."""
    result_df = get_table_jobs()[args.job](spark, args.data_dir, **dict(args.set))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def _int_at_least(minimum: int) -> Callable[[str], int]:
    def integer(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return integer


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trendlearn", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(handler=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    subparser = add_command("overlap", _overlap, "input", "output")
    subparser.add_argument(
        "--countries", nargs=2, default=overlap.COUNTRIES, metavar=("A", "B")
    )

    subparser = add_command("growth", _growth, "input", "output")
    subparser.add_argument(
        "--threshold", type=float, default=SURGE_THRESHOLD_PCT, help="in percent"
    )
    subparser.add_argument(
        "--text-order", action="store_true", help="sort percentages as text"
    )

    subparser = add_command("knn", _knn, *_DIGIT_FILE_ARGS, "output")
    subparser.add_argument(
        "--dimension", type=_int_at_least(1), default=knn.REPORT_DIMENSION
    )
    subparser.add_argument(
        "-k", type=_int_at_least(knn.MIN_VOTERS), default=knn.REPORT_NEIGHBOURS
    )
    subparser.add_argument("--labels", choices=["digits", "integers"], default="digits")

    subparser = add_command("tree", _tree, *_DIGIT_FILE_ARGS, "output")
    subparser.add_argument("--dimension", type=_int_at_least(1), default=TREE_DIMENSION)
    subparser.add_argument("--labels", choices=list(LABEL_PARSERS), default="text")

    subparser = add_command("mlp", _mlp, *_DIGIT_FILE_ARGS, "output")
    subparser.add_argument(
        "--hidden-sizes",
        type=_int_at_least(1),
        nargs="+",
        default=perceptrons.HIDDEN_SIZES,
    )
    subparser.add_argument("--iterations", type=_int_at_least(1), default=ITERATIONS)

    add_command("score", _score, "model", "images", "output")
    add_command("load-trending", _load_trending, "input", "output")
    add_command("load-digits", _load_digits, *_DIGIT_FILE_ARGS, "output")
    add_command("ingest", _ingest, "input", "output")
    add_command("import-trending", _import_trending, "input", "data_dir")
    add_command("import-digits", _import_digits, *_DIGIT_FILE_ARGS, "data_dir")

    subparser = add_command("run", _run, "job", "data_dir")
    subparser.add_argument(
        "--save", metavar="PATH", help="write the result there as Parquet"
    )
    subparser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text",
    )
    subparsers.add_parser("jobs", help="List the jobs that 'run' knows.")
    return parser


def _validate_args(args: argparse.Namespace) -> None:
    """Validate the arguments that can be checked before starting a Spark session."""
    if args.command == "overlap":
        validate_country_pair(*args.countries)
    if args.command == "run":
        if args.job not in get_table_jobs():
            raise ValueError(
                f"there is no job '{args.job}'; 'trendlearn jobs' lists them"
            )
        valid_params = list(inspect.signature(get_table_jobs()[args.job]).parameters)[
            2:
        ]
        unknown_params = [name for name, _ in args.set if name not in valid_params]
        if unknown_params:
            raise ValueError(
                f"{args.job} has the parameters {valid_params}, not {unknown_params}"
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        _validate_args(args)
    except ValueError as error:
        parser.error(str(error))
    if args.command == "jobs":
        for name, job in get_table_jobs().items():
            print(f"{name:30}{_get_doc_summary(job)}")
    else:
        logging.basicConfig(format="%(levelname)s %(message)s")
        logging.getLogger("trendlearn").setLevel(logging.INFO)
        spark = SparkSession.getActiveSession() or build_session(
            f"trendlearn {args.command}"
        )
        args.handler(spark, args)
