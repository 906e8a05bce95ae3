"""Read and parse trending data: raw CSV lines, the log table and saved growth reports."""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlearn.functions.text import (
    PADDING_PATTERN,
    DECIMAL_PATTERN,
    parse_csv_fields,
    has_text,
    matches,
    strip,
    whole_number,
)
from trendlearn.runtime import ensure_parallelism
from trendlearn.sources.tables import SCHEMAS, read_table

# The 18 fields of a CSV record, in file order, with the types they are loaded as.
RECORD_SCHEMA = {
    "video_id": "string",
    "trending_at": "string",
    "title": "string",
    "channel": "string",
    "category_id": "string",
    "category": "string",
    "published_at": "string",
    "tags": "string",
    "views": "bigint",
    "likes": "string",
    "dislikes": "string",
    "comment_count": "string",
    "thumbnail_url": "string",
    "comments_off": "string",
    "ratings_off": "string",
    "removed": "string",
    "description": "string",
    "country": "string",
}
KEY_FIELDS = ("video_id", "category", "country")
_OTHER_NUMBER_FIELDS = ("category_id", "likes", "dislikes", "comment_count")
LOADED_COLUMNS = ("line_id", *RECORD_SCHEMA)
REJECTED_COLUMNS = ("line_id", "file_name", "reason", "line")


def _with_fields(lines: DataFrame, fields: Collection[str]) -> DataFrame:
    """Parse ``fields`` from each ``line``, adding ``texts`` with the raw values that are present."""
    field_indices = {
        name: index for index, name in enumerate(RECORD_SCHEMA) if name in fields
    }
    # Using a generator (explode) stops the optimizer from repeating the parse in each field filter.
    raw_values = F.explode(
        F.array(parse_csv_fields(F.col("line"), list(field_indices.values())))
    )
    columns = {}
    for i, name in enumerate(field_indices):
        raw_value = F.get("texts", i)
        is_numeric = RECORD_SCHEMA[name] == "bigint"
        columns[name] = (
            whole_number(raw_value)
            if is_numeric
            else F.when(raw_value != "", raw_value)
        )
    return lines.withColumn("texts", raw_values).withColumns(columns)


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` as one record, adding its 18 fields and a rejection ``reason``.

    Fields are trimmed, and are null if missing, empty or invalid for their type. Extra fields are
    ignored. ``reason`` is the first match among ``blank``, ``short``, ``header``, ``empty_key``
    and ``bad_views``, or null for a valid record.
    """
    reason = (
        F.when(~has_text(F.col("line")), "blank")
        .when(F.size("texts") < len(RECORD_SCHEMA), "short")
        .when(F.get("texts", list(RECORD_SCHEMA).index("views")) == "views", "header")
        .when(reduce(or_, map(F.isnull, KEY_FIELDS)), "empty_key")
        .when(F.isnull("views"), "bad_views")
    )
    return _with_fields(lines, RECORD_SCHEMA).withColumn("reason", reason).drop("texts")


def prefilter_lines(lines: DataFrame, values: Sequence[str]) -> DataFrame:
    """Keep lines that may have one of ``values`` as a field, as a cheap filter before parsing."""
    if any('"' in value for value in values):
        return lines
    # A field may continue after its closing quote, so the quote can appear anywhere in a value.
    quoted_variants = [
        f'{value[:i]}"{value[i:]}' for value in values for i in range(1, len(value))
    ]
    return lines.where(
        reduce(or_, map(F.col("line").contains, [*values, *quoted_variants]))
    )


def parse_appearances(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse lines into ``row_id`` (the line id) and ``fields``, dropping rows missing any field."""
    records = _with_fields(lines, fields).select(
        F.col("line_id").alias("row_id"), *fields
    )
    return records.dropna(subset=list(fields))


def typed_log(lines: DataFrame) -> DataFrame:
    """Cast full-length, non-header records to the log schema, using ``line_id`` as ``row_id``.

    Values that cannot be cast become null and the row is retained, because each job drops only
    the rows that are missing a field it requires.
    """
    records = parse_records(lines).withColumnRenamed("line_id", "row_id")
    complete_records = records.where(
        F.isnull("reason") | F.col("reason").isin("empty_key", "bad_views")
    )
    numeric_columns = {name: whole_number(F.col(name)) for name in _OTHER_NUMBER_FIELDS}
    schema = StructType.fromDDL(SCHEMAS["trending_log"])
    typed_columns = (F.col(field.name).try_cast(field.dataType) for field in schema)
    return complete_records.withColumns(numeric_columns).select(*typed_columns)


def clean_appearances(
    trending_log: DataFrame,
    fields: Sequence[str],
    countries: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Select ``row_id`` and ``fields``, trimming strings and dropping rows with null or blank fields.

    Filters to ``countries`` if provided. ``carried`` columns are passed through unchanged.
    """
    if countries:
        # The filter on the raw value supports predicate pushdown; the trimmed one does not.
        trending_log = trending_log.where(
            reduce(or_, (F.col("country").contains(code) for code in countries))
        )
        trending_log = trending_log.where(strip(F.col("country")).isin(*countries))
    dtypes = dict(trending_log.dtypes)
    presence_checks, cleaned_columns = [], []
    for name in fields:
        column = F.col(name)
        is_string = dtypes[name] == "string"
        presence_checks.append(has_text(column) if is_string else column.isNotNull())
        cleaned_columns.append(strip(column).alias(name) if is_string else column)
    return trending_log.where(reduce(and_, presence_checks)).select(
        "row_id", *cleaned_columns, *carried
    )


def load_appearances(
    spark: SparkSession, data_dir: str, *fields: str, countries: Sequence[str] = ()
) -> DataFrame:
    """Load cleaned log rows with ``row_id, video_id, country`` and any additional ``fields``."""
    trending_log = read_table(spark, data_dir, "trending_log")
    return clean_appearances(trending_log, ["video_id", "country", *fields], countries)


def load_trending_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trending CSV lines from ``data_dir``."""
    return ensure_parallelism(read_table(spark, data_dir, "trending_lines"), "line_id")


def read_growth_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved growth report as ``country, video_id, pct``. Lines may end in LF or CRLF.

    Blank lines are skipped; malformed lines fail the job.
    """
    line = F.col("value")
    is_valid = matches(
        line, f"(?s)[^;]*;.*,{PADDING_PATTERN}{DECIMAL_PATTERN}%{PADDING_PATTERN}"
    )
    parse_error = F.raise_error(F.concat(F.lit("not a growth report line: "), line))
    country = F.substring_index(line, ";", 1)
    raw_pct = F.substring_index(line, ",", -1)
    id_start = F.length(country) + 2
    raw_video_id = line.substr(id_start, F.length(line) - F.length(raw_pct) - id_start)
    return (
        spark.read.text(path)
        .where(F.when(is_valid, True).when(has_text(line), parse_error))
        .withColumn("middle", raw_video_id)
        .select(
            country.alias("country"),
            strip(F.col("middle")).alias("video_id"),
            F.substring_index(raw_pct, "%", 1).cast("double").alias("pct"),
        )
    )
