import pytest

from tests.compare import assert_same_rows, rows_of
from tests.llm import by_hand, made_up
from trendlearn.llm import queries, substring_dedup
from trendlearn.llm.substring_dedup import remove_repeated_passages


def test_sample_documents(spark, sample_dir, sample):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            by_hand.sha256(" ".join(retained_words)),
        )
        for doc_id, n_words, retained_words in by_hand.deduplicate_passages(
            sample("documents"), 13
        )
    ]
    result = queries.repeated_passages(spark, sample_dir)
    assert_same_rows(rows_of(result.drop("removed")), expected)


@pytest.mark.parametrize("window, partitions", [(13, 1), (3, 7)])
def test_edge_case_documents(frame, awkward_rows, monkeypatch, window, partitions):
    monkeypatch.setattr(substring_dedup, "BUCKET_TEXT_BYTES", 5000)
    result = remove_repeated_passages(
        frame(awkward_rows, partitions=partitions), window
    ).collect()
    actual = [(row.doc_id, row.n_words, by_hand.words(row.text)) for row in result]
    assert_same_rows(actual, list(by_hand.deduplicate_passages(awkward_rows, window)))
    assert all(
        row.n_removed == row.n_words - len(by_hand.words(row.text)) for row in result
    )


def test_duplicate_rows_exceeding_bucket_size_are_processed_once(frame, monkeypatch):
    passage = made_up.generate_text(1, 20)
    repeated_rows = [
        (2, f"{passage} {made_up.generate_text(2, 5)}"),
        (None, passage),
        (None, None),
    ]
    rows = [(1, passage), (2, "another text"), (3, passage), *repeated_rows * 200]
    original_cut_marked = substring_dedup._cut_marked

    def cut_marked_with_row_limit(docs, marks, window):
        if len(docs) > 6:
            raise MemoryError(f"{len(docs)} rows in one task")
        return original_cut_marked(docs, marks, window)

    monkeypatch.setattr(substring_dedup, "BUCKET_TEXT_BYTES", 20_000)
    monkeypatch.setattr(substring_dedup, "_cut_marked", cut_marked_with_row_limit)
    result = remove_repeated_passages(frame(rows))
    assert result.columns == ["doc_id", "n_words", "removed", "text", "n_removed"]
    actual = [
        (row.doc_id, row.n_words, by_hand.words(row.text)) for row in result.collect()
    ]
    assert_same_rows(actual, list(by_hand.deduplicate_passages(rows, 13)))


def test_merges_adjacent_windows_and_preserves_surrounding_whitespace(frame):
    docs = frame(
        [(1, "a b c"), (2, "d e f"), (3, "é\ta b c d e f\nx  a b c"), (4, None)]
    )
    result = {row.doc_id: row for row in remove_repeated_passages(docs, 3).collect()}
    assert [tuple(span) for span in result[3].removed] == [
        (1, 6, 2, 13),
        (8, 3, 17, 22),
    ]
    assert [result[doc_id].text for doc_id in (1, 2, 3, 4)] == [
        "a b c",
        "d e f",
        "é\t\nx  ",
        None,
    ]


def test_window_hashes_are_deduplicated_within_task():
    docs = made_up.table(
        [(doc_id, "the same " * 50) for doc_id in range(200)]
    ).to_batches()[0]
    entries, _ = substring_dedup._build_hash_messages(docs, window=13, buckets=4)
    assert sum(map(len, entries["hashes"].to_pylist())) == 2 * 8


def test_empty_table(frame):
    assert remove_repeated_passages(frame([])).count() == 0
