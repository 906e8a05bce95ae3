import zlib

import pytest

from tests.compare import assert_same_rows, rows_of
from tests.llm import by_hand, made_up
from trendlearn.llm import language_id, queries
from trendlearn.llm.language_id import (
    identify_language,
    keep_known_languages,
    learn_profiles,
)


def test_held_out_accuracy(spark, sample_dir, sample):
    labels = {doc_id: lang for doc_id, _, lang, *_ in sample("documents")}
    result = queries.language_predictions(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert sum(is_correct) / len(is_correct) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {n for n in range(40) if zlib.crc32(str(n).encode()) % 4 == 2}
    langs = ["cc" if n in held_out_ids else "aa" for n in range(40)]
    rows = [
        (n, made_up.generate_text(n, 30, lang), lang) for n, lang in enumerate(langs)
    ]
    data_dir = made_up.write_tables(tmp_path, documents=made_up.table(rows))
    predictions = queries.language_predictions(spark, data_dir).collect()
    assert {row.lang_pred for row in predictions} == {"aa"}


def test_edge_case_profiles_and_scores_match_reference(awkward_docs, awkward_rows):
    profiles = learn_profiles(awkward_docs, size=40)
    assert profiles == {
        lang: by_hand.build_language_profile(
            [row[1] for row in awkward_rows if row[2] == lang], 40
        )
        for lang in made_up.SYLLABLES
    }
    result = identify_language(awkward_docs, profiles, size=40)
    assert result.columns == [*awkward_docs.columns, "lang_pred", "score"]
    expected = [
        (row[0], *by_hand.predict_language(row[1], profiles, 40))
        for row in awkward_rows
    ]
    assert_same_rows(rows_of(result.select("doc_id", "lang_pred", "score")), expected)


def test_profiles_support_large_alphabets(frame):
    text = " ".join(
        chr(0x4E00 + n * n % 9001) + chr(0x20000 + n % 700) * 2 for n in range(5000)
    )
    assert learn_profiles(frame([(1, text, "zh")]), 50) == {
        "zh": by_hand.build_language_profile([text], 50)
    }


def test_breaks_language_ties_alphabetically(frame):
    profiles = learn_profiles(
        frame([(1, "same", "y"), (2, "same", "x"), (3, "42", "digits")])
    )
    assert list(profiles) == ["x", "y"]
    assert identify_language(frame([(1, "SAME")]), profiles).first()[-2:] == ("x", 1.0)


def test_drops_only_non_alphabetic_and_unknown_language_texts(frame, awkward_docs):
    texts = [made_up.generate_text(1, 50), "ka", "Καλημέρα κόσμε", "12 3", None]
    docs = frame(list(enumerate(texts, 1)))
    filtered_df = keep_known_languages(docs, learn_profiles(awkward_docs))
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2]


def test_drops_unknown_language_in_same_script(frame, sample):
    known_rows = [row[:3] for row in sample("documents") if row[2] != "de"]
    known_rows = [row for row in known_rows if any(map(str.isalpha, row[1]))]
    known_rows = [(n, text, lang if n % 5 else None) for n, text, lang in known_rows]
    unknown_texts = [row[1] for row in sample("documents") if row[2] == "de"]
    # The placeholder sentence and the incorrect labels are synthetic test data.
    unknown_texts.append(
        "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt "
        "ut labore et dolore magna aliqua."
    )
    noisy_labels = {1: "en", 2: "es", 3: "fr"}
    docs = frame(
        [
            *known_rows,
            *(
                (-n, text, noisy_labels.get(n))
                for n, text in enumerate(unknown_texts, 1)
            ),
        ]
    )
    retained_texts = dict(
        row[:2] for row in keep_known_languages(docs, learn_profiles(docs)).collect()
    )
    assert {n for n in retained_texts if n >= 0} == {row[0] for row in known_rows}
    assert unknown_texts[-1] not in retained_texts.values()
    # Texts with few distinct words score high in every language, so some pass the filter.
    assert not [
        n for n, text in retained_texts.items() if n < 0 and len(set(text.split())) > 50
    ]


def test_empty_inputs_and_profiles(frame):
    assert learn_profiles(frame([])) == learn_profiles(frame([(1, "text", None)])) == {}
    assert identify_language(frame([(1, "text")]), {}).first()[-2:] == ("und", 0.0)
    assert identify_language(frame([]), {"x": ["a"]}).count() == 0
    filtered_df = keep_known_languages(frame([(1, "text"), (2, "42"), (3, None)]), {})
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_raises_when_max_languages_exceeded(awkward_docs, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="over 2 values"):
        learn_profiles(awkward_docs)
