"""Jobs that validate raw CSV lines and load them into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.operators.ordering import with_global_row_number
from trendlearn.runtime import resolve_output_folder
from trendlearn.sources import digit_files
from trendlearn.sources.digit_files import DigitFiles
from trendlearn.sources.sinks import write_table, write_with_quarantine
from trendlearn.sources.tables import read_table, table_path
from trendlearn.sources.trending import (
    LOADED_COLUMNS,
    REJECTED_COLUMNS,
    load_trending_lines,
    parse_records,
    typed_log,
)


def store_trending_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write valid lines to an 18-column table and quarantine invalid raw lines with a reason."""
    records = parse_records(lines)
    is_valid = F.isnull("reason")
    return write_with_quarantine(
        records, output, is_valid, LOADED_COLUMNS, REJECTED_COLUMNS
    )


def store_labelled_set(files: DigitFiles, output: str) -> DataFrame:
    """Write valid image-label pairs to ``images``, partitioned by split, plus an ``audit`` table."""
    labelled_images = files.store_labelled(f"{output}/images", f"{output}/audit")
    # Spark writes an empty split name to the null partition, so it is read back as null.
    return labelled_images.fillna({"split": ""})


def _store_lines(lines: DataFrame, data_dir: str, table_name: str) -> DataFrame:
    """Write raw lines to a table, setting ``line_id`` to the global row number in file order."""
    numbered_lines = with_global_row_number(lines, ["line_id"]).withColumn(
        "line_id", F.col("position")
    )
    return write_table(
        numbered_lines.drop("position"), table_path(data_dir, table_name)
    )


def import_trending_files(lines: DataFrame, data_dir: str) -> None:
    """Create ``trending_lines`` and ``trending_log`` in ``data_dir`` from raw lines."""
    stored_lines = _store_lines(lines, data_dir, "trending_lines")
    typed_log(stored_lines).write.parquet(table_path(data_dir, "trending_log"))


def import_digit_files(files: DigitFiles, data_dir: str) -> None:
    """Create the pixel line, label line, image and label tables in ``data_dir`` from raw files."""
    stored_files = DigitFiles(
        _store_lines(files.pixel_lines, data_dir, "pixel_lines"),
        _store_lines(files.label_lines, data_dir, "label_lines"),
    )
    stored_files.image_table().write.parquet(table_path(data_dir, "digit_images"))
    stored_files.label_table().write.parquet(table_path(data_dir, "digit_labels"))


def trending_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw trending CSV into a clean table and quarantine invalid lines."""
    output = resolve_output_folder(spark, output, "trending")
    return store_trending_lines(load_trending_lines(spark, data_dir), output)


def trending_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trending lines that fail validation, with the rejection reason."""
    records = parse_records(load_trending_lines(spark, data_dir))
    return records.where(F.isnotnull("reason")).select(*REJECTED_COLUMNS)


def trending_csv_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw trending CSV into the fully typed log that the analysis jobs read."""
    return typed_log(load_trending_lines(spark, data_dir))


def pixel_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the headerless image files from all their lines."""
    return digit_files.infer_column_types(read_table(spark, data_dir, "pixel_lines"))


def pixel_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each image line as a feature vector with its position and quarantine invalid lines."""
    key_columns = ["split", "position", "line_id"]
    return write_with_quarantine(
        digit_files.number_images(
            read_table(spark, data_dir, "pixel_lines"), keep_line=True
        ),
        resolve_output_folder(spark, output, "images"),
        good=F.isnotnull("features"),
        loaded=[*key_columns, "features"],
        quarantined=[*key_columns, "line"],
    )


def label_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label with its original line position; invalid lines get a null label."""
    return digit_files.number_labels(read_table(spark, data_dir, "label_lines"))


def labelled_set_by_position(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the labelled table by joining image and label files on line position."""
    output = resolve_output_folder(spark, output, "labelled-set")
    return store_labelled_set(DigitFiles.from_tables(spark, data_dir), output)


def digit_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that image and label files are aligned and count the valid pairs before training."""
    return DigitFiles.from_tables(spark, data_dir).audit()
