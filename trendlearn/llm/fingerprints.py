"""Bottom-k sketches of word shingles, using only DataFrame functions (Broder, 1997).

A sketch is the sorted array of a text's ``k`` smallest distinct shingle hashes. It is a uniform
sample of the shingles, consistent across texts, and contains all of them if there are fewer than
``k``. Estimates from full sketches have an error of about ``1 / sqrt(k)``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.llm.corpus import WORD_PATTERN

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
PART_SHINGLES = 8192


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value`` without Spark re-evaluating it at each reference in a lambda."""
    return F.transform(F.array(value), func)[0]


def merge(first: Column, second: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.slice(F.sort_array(F.array_union(first, second)), 1, k)


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a full text. Long texts are sketched in chunks, which are then merged.

    A text shorter than ``shingle_words`` yields one shingle. Null or blank text has an empty sketch.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError(
            "a sketch needs k of at least 2 and shingles of at least one word"
        )
    empty = F.array().cast("array<long>")

    def sketch_words(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - shingle_words, F.lit(0))

        def hash_shingle(first: Column) -> Column:
            return F.xxhash64(
                *(F.get(words, first + offset) for offset in range(shingle_words))
            )

        def merge_chunk(acc: Column, first: Column) -> Column:
            starts = F.sequence(first, F.least(first + (PART_SHINGLES - 1), last_start))
            return merge(acc, F.transform(starts, hash_shingle), k)

        merged = F.aggregate(
            F.sequence(F.lit(0), last_start, F.lit(PART_SHINGLES)), empty, merge_chunk
        )
        return F.when(F.size(words) > 0, merged).otherwise(empty)

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), sketch_words
    )


def distinct_shingles(sketch_col: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the kth hash. Counts below ``k`` are exact."""
    hash_space_fraction = (
        F.get(sketch_col, k - 1).cast("double") + 2.0**63 + 1
    ) / 2.0**64
    return F.coalesce((k - 1) / hash_space_fraction, F.size(sketch_col).cast("double"))


def _compare_sketches(
    first: Column, second: Column, k: int
) -> tuple[Column, Column, Column]:
    """Return the intersection size and each sketch's size within the hash range both cover."""
    max_hash = F.least(F.get(first, k - 1), F.get(second, k - 1), F.lit(2**63 - 1))
    sizes = (
        F.size(F.filter(hashes, lambda value: value <= max_hash))
        for hashes in (first, second)
    )
    return F.size(F.array_intersect(first, second)), *sizes


def resemblance(first: Column, second: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, or return 1 if both are empty."""
    overlap, first_size, second_size = _compare_sketches(first, second, k)
    return F.coalesce(
        F.try_divide(overlap, first_size + second_size - overlap), F.lit(1.0)
    )


def containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of shingles in ``part`` that are in ``whole``; 1 if ``part`` is empty.

    Returns null if ``whole`` is so much larger that no hash of ``part`` is in its sketch's range.
    """
    overlap, part_size, _ = _compare_sketches(part, whole, k)
    return F.when(F.size(part) == 0, 1.0).otherwise(F.try_divide(overlap, part_size))


def sketch_to_hex(sketch_col: Column) -> Column:
    """Encode a sketch as a string with 16 lower-case hex digits per hash."""
    digits = F.array_join(
        F.transform(sketch_col, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )
    return F.lower(digits)


def with_sketch(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace the ``sketch`` column, computed from each row's full ``text``.

    Null and blank texts get an empty sketch. A sketch depends only on its text, so duplicate rows
    get identical sketches. Empty input produces empty output.
    """
    return docs.withColumn("sketch", sketch(F.col("text"), k, shingle_words))


def with_similarity(
    sketched: DataFrame, references: Mapping[str, Column], k: int = SKETCH_SIZE
) -> DataFrame:
    """Compare ``sketch`` with reference sketches in the same row, such as a previous version's.

    Adds ``distinct_shingles`` and, for each name in ``references``, the sketch ``<name>_sketch``,
    the Jaccard similarity ``near_<name>`` and the containment ``contained_in_<name>``.
    """
    sketch_col = F.col("sketch")
    estimates = {"distinct_shingles": distinct_shingles(sketch_col, k)}
    for name in references:
        estimates[f"near_{name}"] = resemblance(sketch_col, F.col(f"{name}_sketch"), k)
        estimates[f"contained_in_{name}"] = containment(
            sketch_col, F.col(f"{name}_sketch"), k
        )
    sketches = {f"{name}_sketch": reference for name, reference in references.items()}
    return sketched.withColumns(sketches).withColumns(estimates)


def merge_sketches_by_key(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge ``sketch`` values grouped by ``keys`` (e.g. per source or book), including null keys.

    Hashes are deduplicated first, then each task emits only the ``k`` smallest per group.
    """
    group = F.struct(*keys).alias("group")
    hashes = sketches.select(group, F.explode_outer("sketch").alias("hash")).distinct()
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k = hashes.withColumn("rank", rank).where(F.col("rank") <= k)
    merged = bottom_k.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select("group.*", "sketch")
