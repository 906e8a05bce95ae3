"""Parse raw digit files: one headerless CSV of images and one of labels per split.

Images and labels are matched only by line number, so every line is assigned a ``position`` before
invalid lines are dropped. Each image line is parsed once, into a packed vector. Only line ids are
sorted, and the vectors are shuffled once, for the join with their positions.

Image lines are parsed with Arrow's string kernels, which process 784 values about four times as
fast as ``rlike``, ``split`` and ``cast``.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.functions.text import (
    PADDING_PATTERN,
    DECIMAL_PATTERN,
    has_text,
    single_digit,
    strip,
    whole_number,
)
from trendlearn.functions.vectors import (
    most_common_width,
    map_batches,
    scatter,
    to_arrays,
    to_packed,
    unpack_features,
)
from trendlearn.images import PIXELS, SPLITS, train_split
from trendlearn.operators.ordering import with_group_row_number
from trendlearn.runtime import checkpoint, ensure_parallelism, run_concurrently
from trendlearn.sources.sinks import write_table
from trendlearn.sources.tables import read_table
from trendlearn.sources.text_files import read_split_lines

log = logging.getLogger(__name__)

LINES_PER_TASK = 20_000

_SMALL_INTEGER = "[+-]?[0-9]{1,9}"
# Patterns counted per column for type inference. Integers also count as numbers.
_VALUE_KINDS = {
    "n_empty": "",
    "n_integers": _SMALL_INTEGER,
    "n_numbers": f"{DECIMAL_PATTERN}|NaN",
}

# Parsers for trimmed label lines, by label type. Invalid values parse to null.
LABEL_PARSERS: dict[str, Callable[[Column], Column]] = {
    "digits": single_digit,
    "integers": lambda text: whole_number(text).try_cast("int"),
    "text": lambda text: F.when(text != "", text),
}


def _has_width(lines: pa.Array, width: int) -> pa.BooleanArray:
    return pc.equal(pc.count_substring(lines, ","), width - 1)


def _is_numeric_line(
    lines: pa.Array, width: int, number_pattern: str = DECIMAL_PATTERN
) -> pa.BooleanArray:
    """Check whether each line is ``width`` comma-separated values matching ``number_pattern``."""
    field_pattern = f"{PADDING_PATTERN}{number_pattern}{PADDING_PATTERN}"
    is_numeric = pc.match_substring_regex(
        lines, rf"\A{field_pattern}(?:,{field_pattern})*\z"
    )
    return pc.and_(is_numeric, _has_width(lines, width))


def parse_images(
    lines: DataFrame, width: int = PIXELS, pack: bool = False, keep_line: bool = False
) -> DataFrame:
    """Parse each ``line`` into ``features``, or null if it is not ``width`` plain decimals."""

    def parse_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        is_valid = _is_numeric_line(batch["line"], width)
        values = pc.split_pattern(batch["line"].filter(is_valid), ",").flatten()
        matrix = (
            pc.ascii_trim_whitespace(values)
            .cast(pa.float64())
            .to_numpy()
            .reshape(-1, width)
        )
        return [scatter(to_packed(matrix) if pack else to_arrays(matrix), is_valid)]

    features_schema = "features binary" if pack else "features array<double>"
    return map_batches(
        lines, parse_batch, features_schema, drop="" if keep_line else "line"
    )


def _parse_labels(lines: DataFrame, kind: str = "digits") -> DataFrame:
    """Replace ``line`` with a ``label`` parsed by ``LABEL_PARSERS[kind]``, or null if invalid."""
    return lines.withColumn("label", LABEL_PARSERS[kind](strip(F.col("line")))).drop(
        "line"
    )


def _number_lines(lines: DataFrame) -> DataFrame:
    """Add ``position``, the 1-based line number within each split."""
    return with_group_row_number(lines, ["split"], ["line_id"])


def _join_lines(positions: DataFrame, lines: DataFrame) -> DataFrame:
    """Join numbered line ids back to their text or vectors."""
    # The hint avoids sorting the wide side and prevents it from being broadcast because of its
    # small size on disk.
    return lines.join(positions.hint("shuffle_hash"), ["split", "line_id"])


def number_images(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Add each line's ``position`` and parse the line with ``parse_images``."""
    # Spark sizes tasks by the compressed text, which is about a tenth the size of the vectors.
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(lines.count() / LINES_PER_TASK))
    numbered = _join_lines(_number_lines(lines.drop("line")), lines)
    return parse_images(
        numbered.repartition(num_partitions, "position"), keep_line=keep_line
    )


def number_labels(lines: DataFrame) -> DataFrame:
    """Return ``split, position, line_id, label`` for every label line."""
    return _number_lines(_parse_labels(lines)).select(
        "split", "position", "line_id", "label"
    )


def _count_value_kinds(lines: pa.Array) -> dict[str, np.ndarray]:
    """Count total values and ``_VALUE_KINDS`` matches per column, for lines of 784 values."""
    # Fast path: nearly all lines contain only integers and need no per-value checks.
    non_integer_lines = lines.filter(
        pc.invert(_is_numeric_line(lines, PIXELS, _SMALL_INTEGER))
    )
    values = pc.ascii_trim_whitespace(
        pc.split_pattern(non_integer_lines, ",").flatten()
    )
    counts = {"n_values": np.full(PIXELS, len(lines))}
    for name, pattern in _VALUE_KINDS.items():
        is_match = pc.match_substring_regex(values, rf"\A(?:{pattern})\z")
        counts[name] = (
            is_match.to_numpy(zero_copy_only=False).reshape(-1, PIXELS).sum(axis=0)
        )
    for name in ("n_integers", "n_numbers"):
        counts[name] += len(lines) - len(non_integer_lines)
    return counts


def _count_per_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        complete = batch.filter(_has_width(batch["line"], PIXELS))
        for split in complete["split"].unique():
            counts = _count_value_kinds(
                complete["line"].filter(pc.equal(complete["split"], split))
            )
            dims = np.arange(PIXELS, dtype=np.int32)
            yield pa.record_batch(
                {"split": pa.repeat(split, PIXELS), "dim": dims, **counts}
            )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each column's type and count its empty and non-numeric values, per split.

    Only lines with exactly 784 values are considered.
    """
    count_columns = ["n_values", *_VALUE_KINDS]
    schema = "split string, dim int, " + ", ".join(
        f"{name} bigint" for name in count_columns
    )
    inferred_type = (
        F.when((F.col("n_text") > 0) | (F.col("n_numbers") == 0), "string")
        .when(F.col("n_integers") == F.col("n_numbers"), "int")
        .otherwise("double")
    )
    return (
        lines.select("split", "line")
        .mapInArrow(_count_per_split, schema)
        .groupBy("split", "dim")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumn("n_text", F.col("n_values") - F.col("n_empty") - F.col("n_numbers"))
        .select(
            "split",
            "dim",
            F.concat(F.lit("_c"), "dim").alias("column_name"),
            "n_empty",
            "n_text",
            inferred_type.alias("inferred_type"),
        )
    )


@dataclass(frozen=True)
class DigitFiles:
    """Raw image and label lines for all splits, each with columns ``line_id, split, line``.

    A valid image line has ``width`` values. ``labels`` selects the parser from ``LABEL_PARSERS``.
    """

    pixel_lines: DataFrame
    label_lines: DataFrame
    width: int = PIXELS
    labels: str = "digits"

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, labels: str = "digits"
    ) -> "DigitFiles":
        """Load image and label lines from the tables in ``data_dir``."""
        pixel_lines = ensure_parallelism(
            read_table(spark, data_dir, "pixel_lines"), "line_id"
        )
        return cls(
            pixel_lines, read_table(spark, data_dir, "label_lines"), PIXELS, labels
        )

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        train_images: str,
        train_labels: str,
        test_images: str,
        test_labels: str,
        labels: str = "digits",
    ) -> "DigitFiles":
        """Load lines from four CSV files, or from four folders whose files are ordered by name.

        The width is inferred as the most common field count among non-blank training lines.
        """
        pixel_lines = read_split_lines(spark, train_images, test_images)
        num_commas = F.octet_length("line") - F.octet_length(
            F.replace("line", F.lit(","))
        )
        width = most_common_width(
            train_split(pixel_lines).where(has_text(F.col("line"))), num_commas + 1
        )
        label_lines = read_split_lines(spark, train_labels, test_labels)
        return cls(pixel_lines, label_lines, width or PIXELS, labels)

    def audit(self) -> DataFrame:
        """Count lines, invalid lines and valid pairs per split, and check if line counts match."""
        return _audit_counts(self._parse_and_pair()[1])

    def store_labelled(self, path: str, audit_path: str) -> DataFrame:
        """Write valid pairs as ``split, position, label, features``, partitioned by split.

        The audit is written to ``audit_path``. Line count mismatches and dropped pairs are logged.
        """
        return self._keep(
            lambda pairs: write_table(unpack_features(pairs), path, ["split"]),
            audit_path,
        )[1]

    def model_input(self, audit_path: str, needs_training: bool = True) -> DataFrame:
        """Return valid training and test pairs, packed and checkpointed, with positions as ids.

        Also writes the audit. Raises ``ValueError`` if ``needs_training`` is set and there is no
        valid training pair.
        """
        in_splits = F.col("split").isin(*SPLITS)
        pair_counts, valid_pairs = self._keep(
            lambda pairs: checkpoint(pairs.where(in_splits)), audit_path
        )
        if needs_training and not pair_counts.get("train"):
            raise ValueError(
                f"no usable training pair: expected lines of {self.width} plain numbers, "
                f"and labels that are {self.labels}"
            )
        return valid_pairs.withColumnRenamed("position", "image_id")

    def image_table(self) -> DataFrame:
        """Return ``image_id, split, pixels`` per line; pixels are null unless all are integers."""
        pixels = F.col("features").try_cast("array<int>")
        all_integers = pixels.cast("array<double>") == F.col("features")
        return parse_images(self.pixel_lines, self.width).select(
            F.col("line_id").alias("image_id"),
            "split",
            F.when(all_integers, pixels).alias("pixels"),
        )

    def label_table(self) -> DataFrame:
        """Return ``image_id, label`` for the rows of ``image_table`` that have a valid label."""
        images = _number_lines(self.pixel_lines.drop("line"))
        labelled = images.join(self._numbered_labels().dropna(), ["split", "position"])
        return labelled.select(F.col("line_id").alias("image_id"), "label")

    def _keep(
        self, save_pairs: Callable[[DataFrame], DataFrame], audit_path: str
    ) -> list:
        """Save the audit and valid pairs concurrently; return per-split counts and saved pairs."""
        images, pairs = self._parse_and_pair()
        steps = partial(_save_audit, pairs, audit_path), partial(
            save_pairs, _select_valid_pairs(images, pairs)
        )
        return run_concurrently(images.sparkSession, *steps)

    def _numbered_labels(self) -> DataFrame:
        return _number_lines(_parse_labels(self.label_lines, self.labels)).drop(
            "line_id"
        )

    def _parse_and_pair(self) -> tuple[DataFrame, DataFrame]:
        """Return packed image ``features`` and a full outer join of image and label positions.

        Each joined row has the image's ``line_id`` and the ``label``. ``good_image`` and
        ``good_label`` are null for positions past the end of the corresponding file.
        """

        def read_images() -> tuple[DataFrame, DataFrame]:
            parsed = checkpoint(parse_images(self.pixel_lines, self.width, pack=True))
            is_valid = F.isnotnull("features").alias("good_image")
            return parsed, _number_lines(parsed.select("split", "line_id", is_valid))

        spark = self.pixel_lines.sparkSession
        (images, positions), labels = run_concurrently(
            spark, read_images, self._numbered_labels
        )
        labels = labels.withColumn("good_label", F.isnotnull("label"))
        return images, positions.join(labels, ["split", "position"], "full")


def _select_valid_pairs(images: DataFrame, pairs: DataFrame) -> DataFrame:
    valid_pairs = _join_lines(
        pairs.where(F.col("good_image") & F.col("good_label")), images
    )
    return valid_pairs.select("split", "position", "label", "features")


def _audit_counts(pairs: DataFrame) -> DataFrame:
    is_valid_image = F.col("good_image")
    is_valid_label = F.col("good_label")
    counts = pairs.groupBy("split").agg(
        F.count(is_valid_image).alias("n_image_lines"),
        F.count(is_valid_label).alias("n_label_lines"),
        F.count_if(~is_valid_image).alias("bad_images"),
        F.count_if(~is_valid_label).alias("bad_labels"),
        F.count_if(is_valid_image & is_valid_label).alias("usable_pairs"),
    )
    return counts.withColumn(
        "aligned", F.col("n_image_lines") == F.col("n_label_lines")
    )


def _save_audit(pairs: DataFrame, path: str) -> dict[str, int]:
    """Write the audit table and return the number of valid pairs per split.

    Logs warnings for line count mismatches and dropped pairs.
    """
    audit_rows = write_table(_audit_counts(pairs), path).collect()
    for counts in (row.asDict() for row in audit_rows):
        if not counts["aligned"]:
            log.warning(
                "%(split)s: %(n_image_lines)d image lines but %(n_label_lines)d label lines",
                counts,
            )
        num_dropped = (
            min(counts["n_image_lines"], counts["n_label_lines"])
            - counts["usable_pairs"]
        )
        if num_dropped:
            log.warning(
                "%(split)s: kept %(usable_pairs)d pairs and dropped %(dropped)d "
                "(%(bad_images)d bad images, %(bad_labels)d bad labels)",
                counts | {"dropped": num_dropped},
            )
    return {row["split"]: row["usable_pairs"] for row in audit_rows}
