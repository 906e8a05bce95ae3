"""Jobs that run the corpus operators on a data directory with production settings.

Each job returns one row per input row, with digests in place of long texts and lists.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.llm.corpus import read_corpus_table, text_or_empty
from trendlearn.llm.decontamination import find_contamination
from trendlearn.llm.identifiers import KINDS
from trendlearn.llm.language_id import identify_language, learn_profiles
from trendlearn.llm.mixing import Mix, mix_sources
from trendlearn.llm.packing import write_packed_tokens
from trendlearn.llm.sanitisation import find_personal_data
from trendlearn.llm.sharding import shuffle_into_shards
from trendlearn.llm.simhash import near_duplicate_groups
from trendlearn.llm.substring_dedup import remove_repeated_passages
from trendlearn.llm.warc_pages import build_page_index, write_warc
from trendlearn.llm.warc_reader import read_warc
from trendlearn.runtime import resolve_output_folder

NUM_SHARDS = 24


def training_mix(docs: DataFrame) -> Mix:
    """Build a mix 1.5x the corpus size, cycling source weights 3, 1, 2, capped at two epochs."""
    return mix_sources(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; report removals and a remaining-text digest."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=13
    )
    normalised = F.trim(
        F.regexp_replace(text_or_empty(), r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalised, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest, "removed")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using profiles trained with a 25% holdout."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in the training mix, along with its source's target."""
    usage = training_mix(read_corpus_table(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a word 10-gram with a benchmark item and summarise the matches."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(*tables, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_token_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 token ids and return the segment index."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return write_packed_tokens(
        docs, resolve_output_folder(spark, output, "tokens"), sequence_length=2048
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document identifier counts by kind and redaction spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back and index the archives."""
    folder = resolve_output_folder(spark, output, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    index = build_page_index(read_warc(spark, folder))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents a shard and slot by a uniform shuffle into 24 row-balanced shards."""
    text = text_or_empty()
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded = shuffle_into_shards(docs, NUM_SHARDS, keys=["doc_id", "text_crc32"])
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))
