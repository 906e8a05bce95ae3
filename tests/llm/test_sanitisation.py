"""All names, addresses and numbers in these tests are synthetic."""

import math
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, rows_of
from tests.llm import by_hand, made_up
from trendlearn.llm import queries, sanitisation, sieve
from trendlearn.llm.identifiers import KINDS, find_identifiers
from trendlearn.llm.sanitisation import (
    DisclosurePolicy,
    find_personal_data,
    revealing_terms,
    sanitise,
)

PII_DOCUMENTS = [
    (1, "Café Quillon is at ana@example.com for the tuba"),
    (2, "write to ANA@example.com, the quillon tuba office"),
    (3, "the tuba is loud"),
    (4, "copied zither line 10.0.0.1"),
    (5, "copied zither line 10.0.0.1"),
    *((n, "the weather is fine") for n in range(6, 41)),
]

EMAIL_ADDRESS = "jane.quillon@x.org"
TEXTS_WITH_EMAIL = [f"note{n} Quillon {EMAIL_ADDRESS}" for n in range(20)]

pieces = st.sampled_from(
    [
        *"a@.-+ _(é19",
        "256",
        "1.2.",
        "0001",
        "x@y.z",
        "+1 202",
        "555-0100",
        "4111 1111",
        "1111",
    ]
)


def with_filler_documents(texts):
    return list(enumerate([*texts, *["the weather is fine"] * 200]))


@settings(deadline=None, max_examples=500)
@given(st.lists(pieces, max_size=16).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert [match[:3] for match in find_identifiers(text)] == by_hand.identifiers(text)


def test_long_character_runs_are_scanned_in_linear_time():
    start_time = time.process_time()
    text = f"@ {'a' * 300_000} {'1' * 300_000}. {'0' * 9000}1.2.3.4"
    assert [match.entity for match in find_identifiers(text)] == ["ip:1.2.3.4"]
    assert time.process_time() - start_time < 10


def test_sample_documents(spark, sample_dir, sample):
    result = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    assert len(result) == len(sample("documents"))
    for doc_id, text, *_ in sample("documents"):
        expected, row = by_hand.identifiers(text), result[doc_id]
        labels, counts = [":".join(map(str, span)) for span in expected], Counter(
            s[0] for s in expected
        )
        assert row[1:6] == (
            *(counts[kind] for kind in KINDS),
            by_hand.sha256(",".join(labels)),
        )
        assert [
            label for label in row.spans.split(",") if label.startswith(KINDS)
        ] == labels
        assert expected or not row.spans


def test_disclosure_is_mutual_information_over_information_content(frame):
    def compute_disclosure(joint_count, doc_freq):
        return math.log((joint_count / 40) / (2 / 40 * doc_freq / 40)) / -math.log(
            2 / 40
        )

    entity = "email:ana@example.com"
    doc_freqs = {"quillon": 2, "tuba": 3, "the": 38}
    assert_same_rows(
        rows_of(revealing_terms(frame(PII_DOCUMENTS), DisclosurePolicy(threshold=0.0))),
        [(term, entity, compute_disclosure(2, n)) for term, n in doc_freqs.items()],
    )


def test_redacts_identifiers_and_revealing_terms(frame):
    docs = frame(PII_DOCUMENTS)
    sanitised_df = sanitise(docs)
    assert sanitised_df.columns == docs.columns
    assert sorted(row[:2] for row in sanitised_df.collect()) == [
        (1, "Café  is at <email> for the tuba"),
        (2, "write to <email>, the  tuba office"),
        PII_DOCUMENTS[2],
        (4, "copied zither line <ip>"),
        (5, "copied zither line <ip>"),
        *PII_DOCUMENTS[5:],
    ]


def test_stricter_policy_generalises_terms_when_safe(
    spark, frame, monkeypatch, every_size_is_large
):
    monkeypatch.setattr(sieve, "MAX_WORD_BITS", 1)
    taxonomy_rows = [("tuba", "instrument"), ("quillon", "tuba")]
    taxonomy_df = spark.createDataFrame(taxonomy_rows, ["term", "broader"])
    sanitised_df = sanitise(
        frame(PII_DOCUMENTS), DisclosurePolicy(threshold=0.8), taxonomy_df
    )
    texts = dict(row[:2] for row in sanitised_df.collect())
    assert texts[1] == "Café  is at <email> for the instrument"
    assert texts[3] == "the instrument is loud"
    assert texts[6] == "the weather is fine"


@pytest.mark.parametrize(
    "stray", [f"Quillon {'the ' * 10}{EMAIL_ADDRESS}", EMAIL_ADDRESS, "quillon@y.org"]
)
def test_term_is_flagged_despite_distant_name_or_standalone_email(frame, stray):
    terms_df = revealing_terms(
        frame(with_filler_documents([*TEXTS_WITH_EMAIL, stray])),
        DisclosurePolicy(threshold=1.0),
    )
    assert rows_of(terms_df) == [("quillon", f"email:{EMAIL_ADDRESS}", 1.0)]


def test_flags_name_that_always_appears_far_from_same_email(frame, every_size_is_large):
    texts = [f"Quillon note{n} {'the ' * 50}{EMAIL_ADDRESS}" for n in range(8)]
    terms_df = revealing_terms(frame(with_filler_documents(texts)))
    assert rows_of(terms_df) == [("quillon", f"email:{EMAIL_ADDRESS}", 1.0)]


def test_term_is_flagged_despite_a_few_documents_without_entity(spark, tmp_path):
    rows = with_filler_documents(
        [*TEXTS_WITH_EMAIL, "Quillon came", "ask Quillon", "the Quillon road"]
    )
    data_dir = made_up.write_tables(tmp_path, documents=made_up.table(rows))
    result = queries.personal_data(spark, data_dir).collect()
    actual = [
        (row.doc_id, s) for row in result for s in row.spans.split(",") if "term" in s
    ]
    name_offsets = [(n, text.index("Quillon")) for n, text in rows if "Quillon" in text]
    assert sorted(actual) == [
        (n, f"term:{start}:{start + 7}") for n, start in name_offsets
    ]


def test_duplicate_passages_and_single_documents_do_not_flag_terms(frame):
    words = [f"rare{n}" for n in range(60)]
    passage = " ".join([*words[:30], EMAIL_ADDRESS, *words[30:]])
    duplicates = [passage, passage, f"one {passage} two", f"three {passage} four"]
    unique_text = f"zither {'the ' * 10}10.0.0.1 is fine 10.0.0.1"
    assert (
        revealing_terms(
            frame(with_filler_documents([*duplicates, unique_text]))
        ).count()
        == 0
    )


def test_computes_document_frequencies_without_candidate_list(frame):
    docs = frame(
        list(enumerate([f"tuba Tuba {EMAIL_ADDRESS}", "a tuba", EMAIL_ADDRESS, None]))
    )
    assert sorted(rows_of(sanitisation._compute_document_frequencies(docs))) == [
        ("a", 1),
        ("tuba", 2),
    ]


def test_cooccurrences_exclude_distant_terms_common_elsewhere(frame, monkeypatch):
    captured_dfs = []
    find_cooccurrences = sanitisation._meetings

    def capture_cooccurrences(*args):
        captured_dfs.append(find_cooccurrences(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(sanitisation, "_meetings", capture_cooccurrences)
    texts = [f"weather Quillon note{n} {'the ' * 50}{EMAIL_ADDRESS}" for n in range(8)]
    revealing_terms(frame(with_filler_documents(texts)))
    assert {row.term for row in captured_dfs[0].collect()} == {"quillon", "the"}


def test_edge_case_documents(awkward_docs, awkward_rows):
    result = find_personal_data(awkward_docs).collect()
    actual = [(row.doc_id, [span[:3] for span in row.spans]) for row in result]
    assert_same_rows(
        actual, [(row[0], by_hand.identifiers(row[1])) for row in awkward_rows]
    )


def test_empty_table(frame):
    assert sanitise(frame([])).count() == 0
