from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.compare import assert_same_rows, rows_of
from tests.llm import by_hand, made_up


def read_stage_outputs(output_dir):
    return [pq.read_table(output_dir / name) for name, _ in corpus_pipeline.STAGES]


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, sample, tmp_path
):
    result = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    filtered, deduplicated, decontaminated, mixed, sharded = map(
        rows_of, read_stage_outputs(tmp_path)
    )
    assert_same_rows(
        filtered, [row for row in sample("documents") if any(map(str.isalpha, row[1]))]
    )
    canonical_ids = {min_id for *_, min_id in by_hand.near_duplicates(filtered)}
    assert_same_rows(deduplicated, [row for row in filtered if row[0] in canonical_ids])
    contamination = by_hand.contamination(deduplicated, sample("benchmark"), 10)
    contaminated_ids = {
        doc_id for doc_id, _, hit_indices, _ in contamination if hit_indices
    }
    assert_same_rows(
        decontaminated, [row for row in deduplicated if row[0] not in contaminated_ids]
    )
    assert len(filtered) > len(deduplicated) > len(decontaminated)

    assert set(mixed) < set(decontaminated) and set(Counter(mixed).values()) == {1, 2}
    words_before, words_after = (
        sum(len(by_hand.words(row[1])) for row in rows)
        for rows in (decontaminated, mixed)
    )
    assert abs(words_after / words_before - 1.5) < 0.03
    assert_same_rows([row[:-2] for row in sharded], mixed)
    assert sorted(row[:-3:-1] for row in sharded) == [
        divmod(n, 24) for n in range(len(mixed))
    ]
    assert_same_rows(rows_of(result), sharded)


def test_handles_edge_cases_and_resumes_from_checkpoints(
    spark, awkward_rows, tmp_path, monkeypatch
):
    docs = made_up.with_conflicting_columns(made_up.table(awkward_rows))
    benchmark = made_up.table(
        made_up.make_edge_case_benchmark(), made_up.BENCHMARK_SCHEMA
    )
    data_dir = made_up.write_tables(tmp_path, documents=docs, benchmark=benchmark)
    result = rows_of(corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")))
    *intermediate_tables, _ = read_stage_outputs(tmp_path / "out")
    assert all(table.column_names == docs.column_names for table in intermediate_tables)
    assert result and {row[:-2] for row in result} < set(rows_of(docs))

    uncallable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", uncallable_stages)
    assert_same_rows(
        rows_of(corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))), result
    )


def test_empty_tables(spark, tmp_path):
    empty_tables = {
        "documents": made_up.table([]),
        "benchmark": made_up.table([], made_up.BENCHMARK_SCHEMA),
    }
    result = corpus_pipeline.run(spark, made_up.write_tables(tmp_path, **empty_tables))
    assert (result.columns, result.count()) == (
        [*made_up.DOCUMENTS_SCHEMA.names, "shard", "slot"],
        0,
    )
