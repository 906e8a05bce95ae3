"""Write web pages to WARC archives with payload deduplication, and restore them."""

import gzip
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlearn import folders
from trendlearn.llm.corpus import text_or_empty
from trendlearn.llm.files import open_to_publish
from trendlearn.llm.warc_format import RECORD_END
from trendlearn.operators.skew import join_lookup
from trendlearn.runtime import checkpoint

MIN_REVISIT_BYTES = 100
GZIP_LEVEL = 3

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    compress: bool = True,
) -> None:
    """Write one WARC 1.1 record per (``page_id``, ``url``, ``html``) row to a new ``output_dir``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id is written
    as a response and the rest as revisits of it. Only digests are grouped, so pages are not shuffled
    as long as the duplicate digests are few enough to broadcast. With ``compress``, each record is
    a separate gzip member, as in published crawls. The directory is published atomically.

    Null html becomes an empty payload and a null url becomes ``about:blank``; line breaks in a url
    are escaped. Duplicate rows produce identical records. A page with a null id is written as a
    revisit of a page with an id where possible. Other columns are ignored, and empty input produces
    an empty archive.
    """
    spark = pages.sparkSession
    output_dir = folders.qualify_path(spark, output_dir)
    if folders.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    payload = text_or_empty("html")
    digest = F.sha2(payload, 256).alias("digest")
    pages = pages.select("page_id", "url", payload.alias("html"), digest)
    eligible_pages = pages.where(F.octet_length("html") >= min_revisit_bytes)
    original = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url")))
    groups = eligible_pages.groupBy("digest").agg(
        original.alias("original"), F.count("*").alias("copies")
    )
    originals = groups.where(F.col("copies") > 1).select("digest", "original.*")
    originals = checkpoint(originals.toDF("digest", "original_id", "original_url"))

    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    record = _format_record(captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ"))
    records = join_lookup(pages, originals, ["digest"], "left").select(
        record.cast("binary")
    )
    folders.write_atomically(
        spark,
        output_dir,
        lambda staging_dir: _write_files(records, staging_dir, compress),
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit in the ``records`` from ``read_warc``.

    Each row has ``page_id``, ``url``, ``record_type`` and, for revisits, the original page's id in
    ``refers_to``. ``payload_bytes`` and ``payload_digest`` are computed from the full payload as
    read, and ``path`` and ``offset`` locate the record that stores it. These payload columns are
    null if that record is missing.
    """
    payload_cols = ["payload_bytes", "payload_digest", "path", "offset"]
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    return _resolve_revisits(
        checkpoint(_select_captures(records.withColumns(payload_stats), payload_cols)),
        payload_cols,
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Restore ``page_id``, ``url`` and ``html`` from WARC ``records``, resolving revisits."""
    html = F.make_valid_utf8(F.col("payload").cast("string"))
    captures = checkpoint(_select_captures(records.withColumn("html", html), ["html"]))
    return _resolve_revisits(captures, ["html"]).select("page_id", "url", "html")


def _write_files(records: DataFrame, output_dir: str, compress: bool) -> None:
    """Write one file per partition and a ``_files`` manifest. A retried task overwrites its file."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            record.as_py() + RECORD_END for batch in batches for record in batch[0]
        )
        name = f"part-{TaskContext.get().partitionId():07d}.warc"
        if compress:
            members = (gzip.compress(member, GZIP_LEVEL, mtime=0) for member in members)
            name += ".gz"
        if first_member := next(members, None):
            with open_to_publish(f"{output_dir}/{name}") as stream:
                size = stream.write(first_member) + sum(map(stream.write, members))
            yield pa.record_batch({"name": [name], "size": [size]})

    manifest = records.toDF("record").mapInArrow(
        write_partition, "name string, size long"
    )
    manifest.write.parquet(f"{output_dir}/_files")


def _select_captures(records: DataFrame, payload_cols: list[str]) -> DataFrame:
    fields = F.col("fields")
    return records.where(fields["warc-type"].isin("response", "revisit")).select(
        fields["warc-page-id"].try_cast("long").alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-type"].alias("record_type"),
        F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias("holder"),
        *payload_cols,
    )


def _resolve_revisits(captures: DataFrame, payload_cols: list[str]) -> DataFrame:
    """Populate each revisit's ``payload_cols`` from the response it references."""
    is_response = F.col("record_type") == "response"
    responses = captures.where(is_response)
    revisits = captures.where(~is_response).drop(*payload_cols)
    referenced = responses.join(
        revisits.select("holder").distinct(), "holder", "left_semi"
    )
    first_response = F.min(
        F.struct(F.col("page_id").alias("refers_to"), *payload_cols)
    ).alias("first")
    originals = checkpoint(
        referenced.groupBy("holder").agg(first_response).select("holder", "first.*")
    )
    resolved = join_lookup(revisits, originals, ["holder"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("holder")


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its original's record id from the page id."""
    name_hash = F.md5(F.concat_ws(":", page_id.cast("string"), "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _escape_uri(url_col: str) -> Column:
    escaped = F.replace(
        F.replace(url_col, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    return F.coalesce(escaped, F.lit("about:blank"))


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header, including its terminating blank line. Null fields are omitted."""
    values = (F.lit(value).cast("string") for value in fields.values())
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in zip(fields, values))
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _format_record(date: str) -> Column:
    page_id = F.col("page_id")
    original_id = F.col("original_id")
    is_revisit = original_id.isNotNull() & ~page_id.eqNullSafe(original_id)
    length = F.octet_length("html")
    http_fields = {"Content-Type": "text/html; charset=utf-8", "Content-Length": length}
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, "").otherwise(F.col("html"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri("url"),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original_id)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, _escape_uri("original_url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(_format_header("WARC/1.1", fields), http_header, body)
