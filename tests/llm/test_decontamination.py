import numpy as np
import pytest

from tests.compare import assert_same_rows, rows_of
from tests.llm import by_hand, made_up
from trendlearn.llm import decontamination, queries
from trendlearn.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from trendlearn.llm.words import TokenizedTexts, rolling_hashes


def assert_finds_all_contamination(frame, docs):
    benchmark = made_up.make_edge_case_benchmark()
    expected = [
        (doc_id, len(words), len(hit_indices), item_ids)
        for doc_id, words, hit_indices, item_ids in by_hand.contamination(
            docs, benchmark, 10
        )
    ]
    assert ["10", "2", "7"] in [row[3] for row in expected]
    result = find_contamination(frame(docs), frame(benchmark, made_up.BENCHMARK_SCHEMA))
    assert_same_rows(
        rows_of(result.select("doc_id", "n_words", "n_hit", "items")), expected
    )


def test_sample_contamination_matches_reference(spark, sample_dir, sample):
    reference = by_hand.contamination(sample("documents"), sample("benchmark"), 10)
    expected = [
        (
            doc_id,
            len(words),
            len(hit_indices),
            len(item_ids),
            by_hand.sha256(",".join(item_ids)),
            bool(hit_indices),
        )
        for doc_id, words, hit_indices, item_ids in reference
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        rows_of(queries.benchmark_contamination(spark, sample_dir)), expected
    )


@pytest.mark.parametrize("part_bytes", [2**20, 250])
def test_edge_cases_with_single_and_multipart_benchmark(
    frame, awkward_rows, monkeypatch, part_bytes
):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    assert_finds_all_contamination(frame, awkward_rows)


def test_hash_collisions_do_not_affect_results(awkward_rows, monkeypatch):
    benchmark = made_up.table(
        made_up.make_edge_case_benchmark(), made_up.BENCHMARK_SCHEMA
    )
    texts = made_up.table(awkward_rows)["text"].combine_chunks()
    empty_spans = TokenizedTexts(texts, "a+").merge(np.empty(0, int), np.empty(0, int))
    expected = decontamination._search_index(
        decontamination._build_index(benchmark, 10), texts, empty_spans
    )
    monkeypatch.setattr(
        decontamination, "rolling_hashes", lambda h, n: rolling_hashes(h, n) % 16
    )
    assert (
        decontamination._search_index(
            decontamination._build_index(benchmark, 10), texts, empty_spans
        )
        == expected
    )


def test_removes_contaminated_documents_or_spans(frame):
    docs = frame([(1, "é: What is 2+2? Four."), (2, "what is 2 times 2"), (3, None)])
    benchmark = frame([(1, "what is 2 + 2")], made_up.BENCHMARK_SCHEMA)
    filtered_df = drop_contaminated(docs, benchmark)
    redacted_df = cut_contamination(docs, benchmark)
    assert filtered_df.columns == redacted_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [2, 3]
    texts = dict(row[:2] for row in redacted_df.collect())
    assert texts == {1: "é: ? Four.", 2: "what is 2 times 2", 3: None}


def test_empty_tables(frame):
    empty_benchmark = frame([], made_up.BENCHMARK_SCHEMA)
    assert rows_of(find_contamination(frame([(1, "a b")]), empty_benchmark)) == [
        (1, 2, [], [], 0)
    ]
    assert (
        find_contamination(
            frame([]), frame([(1, "a")], made_up.BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
