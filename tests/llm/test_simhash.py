import random

import pytest

from tests.compare import assert_same_rows, rows_of
from tests.llm import by_hand
from trendlearn.llm import hamming, queries
from trendlearn.llm.components import connected_components
from trendlearn.llm.simhash import drop_near_duplicates, near_duplicate_groups


def test_sample_documents(spark, sample_dir, sample):
    groups = by_hand.near_duplicates(sample("documents"))
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in groups
    ]
    assert_same_rows(rows_of(queries.near_duplicates(spark, sample_dir)), expected)


def test_edge_case_documents(awkward_docs, awkward_rows, every_size_is_large):
    expected = by_hand.near_duplicates(awkward_rows)
    actual = rows_of(near_duplicate_groups(awkward_docs))
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, canonical_id)
            for doc_id, fingerprint, canonical_id in actual
        ],
        expected,
    )


def test_keeps_one_row_per_near_duplicate_group(awkward_docs, awkward_rows):
    groups = by_hand.near_duplicates(awkward_rows)
    roots = by_hand.hamming_components({fingerprint for _, fingerprint, _ in groups}, 4)
    deduplicated_df = drop_near_duplicates(awkward_docs)
    assert deduplicated_df.columns == awkward_docs.columns
    actual = [
        (roots[by_hand.simhash(row.text)], row.doc_id)
        for row in deduplicated_df.collect()
    ]
    assert_same_rows(
        actual,
        list(
            {
                (roots[fingerprint], canonical_id)
                for _, fingerprint, canonical_id in groups
            }
        ),
    )


def make_clustered_fingerprints():
    """Generate signed 64-bit fingerprints covering all small pairwise Hamming distances."""
    rng, values = random.Random(7), set()

    def make_random_bitmask(num_bits):
        return sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(60):
        value = rng.getrandbits(64)
        values.update(
            value := value ^ make_random_bitmask(rng.randint(1, 7)) for _ in range(6)
        )
    values.update(
        2**64 - 1 ^ make_random_bitmask(rng.randint(1, 5)) for _ in range(120)
    )
    return [value - 2**64 * (value >> 63) for value in values]


@pytest.mark.parametrize(
    "distance, crowded", [(4, 10**6), (4, 2), (3, 1), (6, 10**6), (0, 10**6)]
)
def test_hamming_links_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, crowded
):
    monkeypatch.setattr(hamming, "CROWDED_SEGMENT_VALUE", crowded)
    values = make_clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(zip(values), "fingerprint long")
    edges = rows_of(hamming.hamming_links(fingerprints_df, distance))
    assert by_hand.components(values, edges) == by_hand.hamming_components(
        values, distance
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(200, 300)), (7, 7)]
    edges += [tuple(rng.sample(range(-150, 0), 2)) for _ in range(80)]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    expected = by_hand.components({node for edge in edges for node in edge}, edges)
    assert_same_rows(rows_of(components_df), list(expected.items()))


def test_empty_table(frame):
    assert drop_near_duplicates(frame([])).count() == 0
