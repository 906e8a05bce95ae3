import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from tests.llm import by_hand, made_up
from trendlearn.llm import fingerprints


def shingle_set(text):
    return set(by_hand.shingles(by_hand.words(text), 5))


def estimate_similarity(spark, pairs, k):
    pairs_df = spark.createDataFrame(pairs, "text string, other string")
    other_sketches = {"other": fingerprints.sketch(F.col("other"), k)}
    similarity_df = fingerprints.with_similarity(
        fingerprints.with_sketch(pairs_df, k), other_sketches, k
    )
    merged_sketch = fingerprints.merge(F.col("sketch"), F.col("other_sketch"), k)
    union_size = fingerprints.distinct_shingles(merged_sketch, k)
    return similarity_df.select(
        "near_other", "contained_in_other", union_size
    ).collect()


def exact_similarity(text_a, text_b):
    a, b = shingle_set(text_a), shingle_set(text_b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a | b),
    )


def test_similarity_is_exact_for_short_texts(spark):
    texts = [
        None,
        " ",
        "a",
        "a b",
        "ab",
        "a\tb c d e",
        "a b c d e f g",
        "a b c d e " * 9,
        "é 😀",
    ]
    pairs = [(a, b) for a in texts for b in texts]
    assert [tuple(row) for row in estimate_similarity(spark, pairs, 128)] == [
        exact_similarity(*p) for p in pairs
    ]


def test_estimates_are_within_tolerance_for_long_texts(spark):
    words = made_up.generate_text(1, 30_000).split()
    pairs = [
        (" ".join(words[:10_000]), " ".join(words[start:]))
        for start in (0, 3000, 8000, 10_000)
    ]
    for pair, (jaccard, containment, union_size) in zip(
        pairs, estimate_similarity(spark, pairs, 1024)
    ):
        expected = exact_similarity(*pair)
        assert (jaccard, containment) == pytest.approx(expected[:2], abs=0.06)
        assert union_size == pytest.approx(expected[2], rel=0.1)


def test_merged_partial_sketches_match_full_sketch(awkward_docs, monkeypatch):
    def compute_sketches(part_shingles):
        monkeypatch.setattr(fingerprints, "PART_SHINGLES", part_shingles)
        return rows_of(
            fingerprints.with_sketch(awkward_docs).select("doc_id", "sketch")
        )

    full_sketches = compute_sketches(10**6)
    assert all(sketch == sorted(set(sketch))[:128] for _, sketch in full_sketches)
    assert_same_rows(compute_sketches(37), full_sketches)


def test_merges_sketches_by_key(awkward_docs):
    sketches_df = fingerprints.with_sketch(awkward_docs, k=16)
    rows = rows_of(sketches_df.select("source", "sketch"))
    expected = [
        (
            source,
            sorted({h for name, sketch in rows if name == source for h in sketch})[:16],
        )
        for source in dict(rows)
    ]
    assert_same_rows(
        rows_of(fingerprints.merge_sketches_by_key(sketches_df, ["source"], k=16)),
        expected,
    )


def test_hex_encoding_and_empty_table(spark, frame):
    hex_col = fingerprints.sketch_to_hex(F.lit([-1, 171]).cast("array<long>"))
    assert spark.range(1).select(hex_col).first()[0] == "f" * 16 + "0" * 14 + "ab"
    assert (
        fingerprints.merge_sketches_by_key(
            fingerprints.with_sketch(frame([])), ["source"]
        ).count()
        == 0
    )
