"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into blocks with a fixed word count. Van der Corput points, mapped through the sources'
cumulative proportions, assign each slot to a source, and a source's nth slot holds its nth block.
Any contiguous range of the mix therefore closely matches the target proportions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlearn.llm.corpus import WORD_PATTERN, document_key, text_or_empty, row_struct
from trendlearn.llm.offsets import salt_hot_keys, with_offset
from trendlearn.operators.ordering import with_global_row_number
from trendlearn.operators.skew import fits_broadcast
from trendlearn.runtime import checkpoint

# Maximum number of sources to broadcast, unless their table is measured to be small enough.
MAX_BROADCAST_SOURCES = 20_000

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """A plan for mixing documents from weighted sources.

    ``documents`` has one row per input row: ``doc_id``, ``source``, its ``size`` in words, and its
    source's ``source_size`` and ``target``. ``pieces`` defines the mix when ordered by ``slot`` and
    ``place``. Each piece is ``n_words`` words of ``doc_id`` starting at ``first_word``, in ``epoch``.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the word count used from each, including repeats."""
        join_keys = ["identity", "source_number", "offset"]
        word_counts = self.pieces.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(word_counts, join_keys, "left").fillna({"taken": 0})

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return each ``slot`` with its ``source`` and ``text``, given the plan's input rows.

        Words are joined by a space, and pieces of different documents by a newline.
        """
        spans = F.collect_list(
            F.struct("slot", "place", "first_word", "n_words")
        ).alias("cuts")
        doc_spans = self.pieces.groupBy("identity", "source", "offset").agg(spans)
        texts = docs.select(document_key(), "text").dropDuplicates(["identity"])
        words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)

        def with_text(span: Column) -> Column:
            span_words = F.slice("words", span["first_word"] + 1, span["n_words"])
            return span.withField("text", F.array_join(span_words, " "))

        tokenized = doc_spans.join(texts, "identity").withColumn(
            "words", F.explode(F.array(words))
        )
        pieces = tokenized.select("source", F.inline(F.transform("cuts", with_text)))
        sorted_texts = F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
        return pieces.groupBy("slot", "source").agg(
            F.array_join(sorted_texts, "\n").alias("text")
        )

    def resample(self, docs: DataFrame) -> DataFrame:
        """Repeat each of the plan's input rows as many times as the mix uses it.

        Texts are not split: if a source's target ends within a document, that use counts when it
        covers at least half. Duplicate rows get their mean count, and rows without words are dropped.
        """
        num_repeats = F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int")
        repeat_counts = checkpoint(
            self.usage().groupBy("identity").agg(num_repeats.alias("uses"))
        )
        joined = docs.select(document_key(), row_struct()).join(
            repeat_counts, "identity"
        )
        repeated = joined.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("uses")))
        )
        return repeated.select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` times the word count of ``docs``, allocated to sources by weight.

    ``weights`` maps sources to weights (0 if omitted), or is a sequence cycled over the sources in
    code point order. Each source is capped at ``max_epochs`` times its word count, and the excess
    is redistributed. Each source contributes exactly its target word count, so its last block may
    be short. The plan is deterministic for the given rows and seed.

    Null is treated as its own source and sorts last. Null and empty texts contribute no words, and
    long texts span blocks. Duplicate rows and rows without an id are treated as ordinary documents.
    Any number of sources is supported. Other columns are ignored. Empty input gives an empty mix.
    """
    if budget < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "budget must not be negative; max_epochs and block_words must be positive"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = checkpoint(
        docs.select(document_key(), "doc_id", "source", word_count.alias("size"))
    )
    sources = _with_targets(_weighted_sources(doc_sizes, weights), budget, max_epochs)
    documents = checkpoint(_with_shuffled_offsets(doc_sizes, sources, seed))
    slots = schedule_blocks(
        sources.withColumn("blocks", _ceil_div(F.col("quota"), block_words))
    )
    return Mix(
        documents,
        _split_into_blocks(documents, block_words).join(
            slots, ["source_number", "block"]
        ),
    )


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each ``source_number``, given its ``blocks`` count.

    The first 2**b van der Corput points are all the multiples of 2**-b, so a source whose range
    covers n of them gets exactly n slots. Slots whose point lies beyond the last range are unused.
    """
    total_blocks, num_sources = sources.agg(
        F.zeroifnull(F.sum("blocks")), F.count("*")
    ).first()
    bits = max(total_blocks - 1, 1).bit_length()
    bit_reversed = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast(
        "long"
    )
    slots = (
        sources.sparkSession.range(2**bits)
        .toDF("slot")
        .withColumn("point", bit_reversed)
    )

    # Explode each range into the bins it overlaps to turn the range join into an equi-join. With
    # as many bins as sources, each slot joins to two ranges on average.
    def to_bin(point: Column) -> Column:
        return F.shiftright(point, max(bits - num_sources.bit_length(), 0))

    active_sources = sources.where("blocks > 0").select(
        "source_number", "blocks", F.lit(0).alias("all")
    )
    source_bucket = F.shiftright("source_number", num_sources.bit_length() // 2)
    ranges = (
        with_offset(
            active_sources, "all", source_bucket, ["source_number"], F.col("blocks")
        )
        .withColumns(
            {"first": F.col("offset"), "last": F.col("offset") + F.col("blocks") - 1}
        )
        .select("source_number", "first", "last")
        .withColumn(
            "cell", F.explode(F.sequence(to_bin(F.col("first")), to_bin(F.col("last"))))
        )
    )
    assigned_slots = (
        slots.withColumn("cell", to_bin(F.col("point")))
        .join(
            F.broadcast(ranges) if num_sources <= MAX_BROADCAST_SOURCES else ranges,
            "cell",
        )
        .where(F.col("point").between(F.col("first"), F.col("last")))
    )
    slot_bucket = F.shiftright("slot", bits // 2)
    ranked = with_offset(
        assigned_slots, "source_number", slot_bucket, ["slot"], F.lit(1)
    )
    return ranked.select("slot", "source_number", F.col("offset").alias("block"))


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return _div(dividend + divisor - 1, divisor)


def _source_weight(weights: Weights) -> Column:
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if not is_mapping:
        return F.lit(values)[F.col("source_number") % len(values)]
    names = F.array(*(F.array(F.lit(name).cast("string")) for name in weights))
    return F.lit([0.0, *values])[F.array_position(names, F.array("source")).cast("int")]


def _weighted_sources(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    totals = [F.sum("size").alias("source_size"), F.count("*").alias("source_rows")]
    sources = with_global_row_number(
        doc_sizes.groupBy("source").agg(*totals), [F.asc_nulls_last("source")]
    )
    numbered = sources.withColumn("source_number", F.col("position") - 1).drop(
        "position"
    )
    return numbered.withColumn("weight", _source_weight(weights))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count and its rounded value, ``quota``.

    Uses water-filling: the excess from capped sources is redistributed to the others, which raises
    the level (words per unit weight). This converges in a few iterations, each of which collects
    one row per distinct weight.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")

    def compute_next_level(level: float) -> float:
        uncapped_weight = F.when((weight == 0) | (cap > weight * level), weight).alias(
            "share"
        )
        totals = [F.count("*").alias("n"), F.sum("source_size").alias("words")]
        groups = sources.groupBy(uncapped_weight).agg(*totals).collect()
        capped_words = max_epochs * sum(
            group.words for group in groups if group.share is None
        )
        weight_sum = math.fsum(group.share * group.n for group in groups if group.share)
        return (
            (budget * sum(group.words for group in groups) - capped_words) / weight_sum
            if weight_sum
            else level
        )

    level = 0.0
    while (next_level := compute_next_level(level)) > level:
        level = next_level
    target = F.least(cap, weight * level)
    return sources.withColumns(
        {"target": target, "quota": F.round(target).cast("long")}
    )


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each row to its source's columns, using a broadcast join for large sources to avoid skew."""
    lookup = sources.withColumnRenamed("source", "name")
    condition = F.expr("source <=> name")
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), condition)
    total_rows = sources.agg(F.sum("source_rows")).first()[0]
    hot_sources = F.broadcast(
        lookup.where(F.col("source_rows") > total_rows / MAX_BROADCAST_SOURCES)
    )
    return df.join(hot_sources, condition).unionByName(
        df.join(hot_sources, condition, "anti").join(lookup, condition)
    )


def _with_shuffled_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add each document's word ``offset`` within a random ordering of its source."""
    salted = salt_hot_keys(
        doc_sizes.withColumn("key", F.xxhash64("identity", F.lit(seed)))
    )
    documents = _join_sources(salted, sources)
    bucket = F.pmod("key", F.ceil(F.sqrt("source_rows")))
    doc_offsets = with_offset(
        documents, "source_number", bucket, ["key", "identity"], F.col("size")
    )
    return doc_offsets.drop("name", "key")


def _split_into_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Return each document's word span in every ``block`` it overlaps, up to its source's quota."""
    size = F.col("size")
    offset = F.col("offset")
    quota = F.col("quota")
    last_epoch = _div(quota - 1 - offset, F.col("source_size"))
    start = F.col("epoch") * F.col("source_size") + offset
    stop = F.least(start + size, quota)
    blocks = F.sequence(_div(start, block_words), _div(stop - 1, block_words))
    block_start = F.col("block") * block_words
    span_start = F.greatest(start, block_start)
    return (
        documents.where((size > 0) & (offset < quota))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("block", F.explode(blocks))
        .select(
            *(
                "identity",
                "doc_id",
                "source",
                "source_number",
                "offset",
                "size",
                "epoch",
                "block",
            ),
            (span_start - block_start).alias("place"),
            (span_start - start).alias("first_word"),
            (F.least(stop, block_start + block_words) - span_start).alias("n_words"),
        )
    )
