"""Language identification using ranked character n-gram profiles (Cavnar and Trenkle, 1994).

An n-gram is one to three lower-cased letters of a word, with spaces marking word boundaries. A
profile lists the most frequent n-grams, breaking ties by code point. Within tasks, each n-gram is
packed into one integer using 21 bits per code point.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.llm.batches import (
    iter_chunks,
    lengths_to_offsets,
    make_text_udf,
    run_starts,
    to_struct_array,
)
from trendlearn.llm.corpus import valid_text, row_struct

UNDETERMINED = "und"
PROFILE_SIZE = 1000
MIN_SCORE = 0.25
MAX_LANGUAGES = 2000

# Score thresholds use a low percentile rather than the minimum to be robust to mislabelled rows.
# The margin, a fraction of that percentile score, allows for short and unusual texts.
LOW_END, MARGIN = 0.05, 0.4
MIN_EXAMPLES = 10
# A label is evidence of a known language, so labelled texts get a threshold this much lower.
LABEL_BONUS = 0.1

Profiles = dict[str, list[str]]

_NGRAM_BIT_SHIFTS = (42, 21, 0)
_PAD, _EDGE = 0, 1


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Return the ``size`` most frequent n-grams per ``lang``, counted over all its texts in full.

    Rows with no language or no letters are ignored, and duplicates count each time. Profiles are
    sent to every task, so more than ``MAX_LANGUAGES`` languages raises ``ValueError``.
    """

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                langs = batch["lang"][chunk].dictionary_encode()
                lang_ids, grams, counts = _count_ngrams(
                    batch["text"][chunk], langs.indices.to_numpy()
                )
                yield pa.record_batch(
                    {
                        "lang": langs.dictionary.take(lang_ids),
                        "gram": grams,
                        "n": counts,
                    }
                )

    labelled = docs.select(F.col("lang").cast("string"), valid_text()).dropna()
    counts = labelled.mapInArrow(count_batch_ngrams, "lang string, gram long, n long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top_grams = totals.withColumn("rank", rank).where(F.col("rank") <= size)
    ranked = top_grams.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "gram"))).gram
    )
    profiles = ranked.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; does it name languages?"
        )
    return {lang: [_decode_ngram(gram) for gram in grams] for lang, grams in profiles}


def identify_language(
    docs: DataFrame, profiles: Profiles, size: int = PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred``, the language whose profile is nearest to the full text's, and ``score``.

    The out-of-place distance sums the rank differences of the text's ``size`` most frequent n-grams,
    with a penalty of ``size`` for each one missing from the language profile. Scores range from 1
    (identical ranking) to 0 (no shared n-grams). Ties go to the language that sorts first.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``profiles``
    is empty. Rows are scored independently. Existing columns with either name are replaced.
    """
    languages = sorted(profiles)
    encoded_profiles = [
        pa.array(map(_encode_ngram, profiles[lang][:size]), pa.int64())
        for lang in languages
    ]
    labels = pa.array([*languages, UNDETERMINED])

    def predict_language(texts: pa.Array) -> pa.Array:
        distances, max_distances = _compute_profile_distances(
            texts, encoded_profiles, size
        )
        distances = np.vstack([*distances, max_distances])
        label_indices = np.where(
            max_distances > 0, distances.argmin(axis=0), len(languages)
        )
        score = (max_distances - distances.min(axis=0)) / np.maximum(max_distances, 1)
        return to_struct_array(lang_pred=labels.take(label_indices), score=score)

    prediction = make_text_udf(predict_language, "lang_pred string, score double")(
        valid_text()
    )
    row = F.col("row").withField("lang_pred", F.col("guess.lang_pred"))
    row = row.withField("score", F.col("guess.score"))
    scored = docs.select(row_struct(), prediction.alias("guess"))
    return scored.select(row.alias("row")).select("row.*")


def learn_min_scores(docs: DataFrame, profiles: Profiles) -> dict[str, float]:
    """Learn each language's threshold: its ``LOW_END`` score percentile times ``1 - MARGIN``.

    The examples are all rows whose predicted language matches their ``lang``. Languages with fewer
    than ``MIN_EXAMPLES`` have too few for a reliable percentile and default to ``MIN_SCORE``.
    """
    defaults = dict.fromkeys(profiles, MIN_SCORE)
    if "lang" not in docs.columns:
        return defaults
    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    examples = identify_language(labelled, profiles).where(
        "lang_pred = lang AND score > 0"
    )
    # Rounding limits the percentile's aggregation state to about 1,000 counters per language.
    low_percentile = F.percentile(F.round("score", 3), LOW_END)
    stats = examples.groupBy("lang").agg(low_percentile, F.count("*")).collect()
    return defaults | {
        lang: score * (1 - MARGIN) for lang, score, n in stats if n >= MIN_EXAMPLES
    }


def keep_known_languages(
    docs: DataFrame, profiles: Profiles, min_score: float | None = None
) -> DataFrame:
    """Filter ``docs`` to the rows that score at least ``min_score`` for a profiled language.

    By default, ``learn_min_scores`` learns a threshold for each language from ``docs``.
    Texts without letters are always dropped. If ``profiles`` is empty, all other rows are kept.
    """
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    threshold = F.lit(min_score)
    if min_score is None:
        min_scores = learn_min_scores(docs, profiles)
        threshold_map = F.map_from_arrays(
            F.lit(list(min_scores)), F.lit(list(min_scores.values()))
        )
        threshold = F.try_element_at(threshold_map, "lang_pred")
        if "lang" in docs.columns:
            threshold -= F.when(F.col("row.lang").isNotNull(), LABEL_BONUS).otherwise(0)
    scored = identify_language(docs.select(row_struct(), "text"), profiles)
    is_known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= threshold)
    return scored.where(is_known).select("row.*")


def _encode_ngram(gram: str) -> int:
    return sum(ord(letter) << shift for letter, shift in zip(gram, _NGRAM_BIT_SHIFTS))


def _decode_ngram(gram: int) -> str:
    return "".join(
        chr(gram >> shift & 2**21 - 1) for shift in _NGRAM_BIT_SHIFTS
    ).rstrip("\0")


def _count_ngrams(texts: pa.Array, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count n-grams per group of texts, returning arrays of group ids, n-grams and counts.

    Only trigrams are sorted. Shorter n-grams are their prefixes, so they are already contiguous.
    """
    texts = texts.fill_null("")
    code_points = np.frombuffer(
        f" {' '.join(texts.to_pylist())}  ".encode("utf-32-le"), np.uint32
    )
    unique_points = np.flatnonzero(np.bincount(code_points))
    normalised = [
        ord(char.lower()[0] if char.isalpha() else " ")
        for char in map(chr, unique_points)
    ]
    alphabet = np.union1d([_PAD], normalised)
    base = len(alphabet)
    codes = np.zeros(
        unique_points[-1] + 1, np.uint32 if len(texts) * base**3 < 2**32 else np.int64
    )
    codes[unique_points] = np.searchsorted(alphabet, normalised)
    letters = codes[code_points]
    groups = np.repeat(
        group_ids.astype(codes.dtype), pc.utf8_length(texts).to_numpy() + 1
    )
    keys = np.sort(
        ((groups * base + letters[:-2]) * base + letters[1:-1]) * base + letters[2:]
    )

    results, starts = [], run_starts(keys)
    for length in (3, 2, 1):
        divisor = base ** (3 - length)
        starts = starts[run_starts(keys[starts] // divisor)]
        prefixes = keys[starts] // divisor * divisor
        groups, *digits = np.unravel_index(prefixes, (len(texts), base, base, base))
        in_word = (digits[1] > _EDGE) | (digits[0] > _EDGE) & (length < 3)
        grams = sum(
            alphabet[digit] << shift for digit, shift in zip(digits, _NGRAM_BIT_SHIFTS)
        )
        results.append(
            (
                groups[in_word],
                grams[in_word],
                np.diff(starts, append=len(keys))[in_word],
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def _compute_profile_distances(
    texts: pa.Array, profiles: list[pa.Array], size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text's out-of-place distance to every profile and its maximum possible distance."""
    rows, grams, counts = _count_ngrams(texts, np.arange(len(texts)))
    order = np.lexsort((grams, (rows << 32) - counts))
    rows, grams = rows[order], grams[order]
    ranks = np.arange(len(rows)) - lengths_to_offsets(np.bincount(rows))[rows]
    is_top = ranks < size
    rows, ranks, grams = (
        rows[is_top],
        ranks[is_top],
        pa.array(grams[is_top]).dictionary_encode(),
    )

    def compute_distance(profile: pa.Array) -> np.ndarray:
        profile_ranks = (
            pc.index_in(grams.dictionary, profile)
            .fill_null(-1)
            .take(grams.indices)
            .to_numpy()
        )
        return np.bincount(
            rows,
            np.where(profile_ranks < 0, size, np.abs(profile_ranks - ranks)),
            len(texts),
        )

    return list(map(compute_distance, profiles)), size * np.bincount(
        rows, minlength=len(texts)
    )
