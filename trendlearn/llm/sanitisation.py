"""Redact personal data and terms that allow re-identification (Sánchez and Batet, 2016).

The protected entities are the identifiers found in the corpus. Masking one is not enough if a
rare name always co-occurs with it. A term's *disclosure* of an entity is therefore measured as
their pointwise mutual information, normalised by the entity's information content:

    log(p(entity, term) / (p(entity) * p(term))) / -log(p(entity))

Each probability is a fraction of all documents. A score of 1 means the term only occurs with the
entity. A document contains a term if it appears anywhere in the text outside an identifier.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlearn.llm.batches import (
    iter_chunks,
    to_list_array,
    make_text_udf,
    run_starts,
    to_struct_array,
)
from trendlearn.llm.corpus import (
    ALPHANUMERIC_WORD_PATTERN,
    document_key,
    valid_text,
    row_struct,
)
from trendlearn.llm.identifiers import (
    KINDS,
    PREFILTER_PATTERN,
    Identifier,
    find_identifiers,
)
from trendlearn.llm.sieve import broadcast_bloom_filter, probe_bloom_filter
from trendlearn.llm.spans import replace_spans
from trendlearn.llm.words import TokenizedTexts, rolling_hashes
from trendlearn.operators.skew import join_lookup
from trendlearn.runtime import checkpoint

TERM_KIND = "term"

_SPANS_TYPE = "array<struct<kind string, start int, end int, replacement string>>"
_MENTIONS_TYPE = (
    "array<struct<kind string, start int, end int, entity string, terms array<string>>>"
)
_VOCABULARY_TYPE = "array<struct<term string, before long, after long>>"
_MENTION_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "entity": pa.string(),
        "terms": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Criteria for deciding that a term discloses an entity.

    A term and an entity co-occur in any document that contains both, at any distance. They must
    co-occur in at least ``min_contexts`` distinct contexts, since duplicate passages add no
    evidence. Contexts are distinguished by the ``context_words`` on either side of a mention. For
    a term outside that window, its own neighbours also count, provided they differ on both sides.

    The disclosure score must reach ``threshold``. At 1, a single document with the term but not
    the entity exempts the term. Lower values tolerate some such documents and redact them too.
    """

    threshold: float = 0.9
    min_contexts: int = 2
    context_words: int = 10


def revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each revealing ``term`` with its top-scoring ``entity`` and ``disclosure`` score."""
    return _find_revealing_terms(docs, *_extract_mentions(docs, policy), policy).drop(
        "hash"
    )


def find_personal_data(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` to redact, ordered by start and then kind.

    An identifier's ``replacement`` is its kind, such as ``<email>``. A revealing term is replaced
    by its ``broader`` term in ``taxonomy`` (``term``, ``broader``), or removed if no safe one
    exists. Terms are alphanumeric tokens outside identifiers, with A to Z lower-cased.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows count as
    documents but not as contexts, and get identical results; the same applies to rows with a null
    id. Other columns are ignored, and empty input produces an empty result.
    """
    annotated = _with_spans(docs.select(document_key()), docs, policy, taxonomy)
    return annotated.select("identity.doc_id", "spans")


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return all rows of ``docs`` with the ``find_personal_data`` spans replaced in ``text``."""
    annotated = _with_spans(
        docs.select(document_key(), row_struct()), docs, policy, taxonomy
    )
    redacted = replace_spans(F.make_valid_utf8("row.text"), F.col("spans"))
    return annotated.select(
        F.col("row").withField("text", redacted).alias("row")
    ).select("row.*")


def _with_spans(
    df: DataFrame, docs: DataFrame, policy: DisclosurePolicy, taxonomy: DataFrame | None
) -> DataFrame:
    """Add each document's redaction ``spans`` to ``df``, joining on ``identity``."""
    docs_with_pii, mentions = _extract_mentions(docs, policy)
    revealing = _find_revealing_terms(docs, docs_with_pii, mentions, policy)
    terms = checkpoint(_with_replacements(revealing, taxonomy))
    placeholder = F.format_string("<%s>", "kind").alias("replacement")
    identifiers = mentions.select("identity", "kind", "start", "end", placeholder)
    spans = identifiers.unionByName(
        _find_term_occurrences(docs, terms).withColumn("kind", F.lit(TERM_KIND))
    )

    precedence = F.array_position(F.lit([*KINDS, TERM_KIND]), F.col("kind"))
    span = F.struct("kind", "start", "end", "replacement").alias("span")
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", precedence, span)))
    spans_by_doc = spans.groupBy("identity").agg(sorted_spans["span"].alias("spans"))
    joined = df.join(checkpoint(spans_by_doc), "identity", "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE)))


def _tokenise_terms(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, ALPHANUMERIC_WORD_PATTERN, fold_case=True)


def _identifiers_by_row(texts: pa.Array) -> dict[int, list[Identifier]]:
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    )
    results = map(find_identifiers, texts.take(candidate_rows).to_pylist())
    return {
        row: matches
        for row, matches in zip(candidate_rows.to_pylist(), results)
        if matches
    }


def _non_identifier_mask(
    identifiers: list[Identifier], starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of a text's words that overlap no identifier. Offsets must be sorted."""
    mask = np.ones(len(starts), bool)
    for identifier in identifiers:
        mask[
            bisect_right(ends, identifier.start) : bisect_left(starts, identifier.end)
        ] = False
    return mask


def _exclude_identifier_words(
    texts: pa.Array, words: TokenizedTexts, indices: np.ndarray
) -> np.ndarray:
    """Filter the ascending word ``indices`` to those that overlap no identifier."""
    rows, (starts, ends) = words.rows[indices], words.places(indices, indices)
    mask = np.ones(len(indices), bool)
    unique_rows = np.unique(rows)
    for i, identifiers in _identifiers_by_row(texts.take(unique_rows)).items():
        row_slice = slice(
            bisect_left(rows, unique_rows[i]), bisect_right(rows, unique_rows[i])
        )
        mask[row_slice] = _non_identifier_mask(
            identifiers, starts[row_slice], ends[row_slice]
        )
    return indices[mask]


def _extract_mentions(
    docs: DataFrame, policy: DisclosurePolicy
) -> tuple[DataFrame, DataFrame]:
    """Return the texts with identifiers, and each ``entity`` mention with its context ``terms``.

    The two results join on ``serial``, a surrogate key for each row of ``docs``.
    """

    def find_mentions(texts: pa.Array) -> pa.Array:
        matches = _identifiers_by_row(texts)
        words = _tokenise_terms(texts.take(pa.array(matches, pa.int64())))
        indices = np.arange(len(words.starts))
        starts, ends = words.places(indices, indices)
        tokens = words.strings(indices)
        rows = []
        mentions = []
        for (row, identifiers), first, count in zip(
            matches.items(), words.first_words, words.counts
        ):
            row_slice = slice(first, first + count)
            term_indices = indices[row_slice][
                _non_identifier_mask(identifiers, starts[row_slice], ends[row_slice])
            ]
            next_positions = np.searchsorted(
                starts[term_indices], [match.start for match in identifiers]
            )
            for identifier, pos in zip(identifiers, next_positions):
                context = term_indices[
                    max(pos - policy.context_words, 0) : pos + policy.context_words
                ]
                mentions.append((*identifier, tokens.take(context).to_pylist()))
                rows.append(row)
        return to_list_array(
            np.array(rows), len(texts), pa.array(mentions, _MENTION_ARROW_TYPE)
        )

    mentions_udf = make_text_udf(find_mentions, _MENTIONS_TYPE)
    annotated = docs.select(
        document_key(), valid_text(), mentions_udf(valid_text()).alias("mentions")
    )
    keyed = annotated.withColumn("serial", F.monotonically_increasing_id())
    docs_with_pii = checkpoint(keyed.where(F.size("mentions") > 0))
    mentions = checkpoint(
        docs_with_pii.select("identity", "serial", F.inline("mentions"))
    )
    return docs_with_pii.select("serial", "text"), mentions


def _build_vocabularies(texts: pa.Array, context_words: int) -> pa.Array:
    """Return each text's distinct terms with hashes of their ``before`` and ``after`` contexts.

    A context window that would cross a text boundary is shifted inwards, so none is empty.
    """
    words = _tokenise_terms(texts)
    indices = _exclude_identifier_words(texts, words, np.arange(len(words.starts)))
    rows = words.rows[indices]
    hashes = words.hashes()[indices]
    before, after = np.zeros((2, len(indices)), np.int64)
    for start, stop in pairwise([*run_starts(rows), len(rows)]):
        window_size = min(context_words + 1, stop - start)
        window_hashes = rolling_hashes(hashes[start:stop], window_size).view(np.int64)
        before[start:stop] = np.pad(window_hashes, (window_size - 1, 0), "edge")
        after[start:stop] = np.pad(window_hashes, (0, window_size - 1), "edge")
    occurrences = pa.table(
        {"row": rows, "term": words.strings(indices), "before": before, "after": after}
    )
    groups = occurrences.group_by(["row", "term"], use_threads=False)
    hash_sums = groups.aggregate([("before", "sum"), ("after", "sum")]).sort_by("row")
    rows, terms, before, after = (
        hash_sums[name].combine_chunks()
        for name in ("row", "term", "before_sum", "after_sum")
    )
    entries = to_struct_array(term=terms, before=before, after=after)
    return to_list_array(rows.to_numpy(), len(texts), entries)


def _meetings(
    holders: DataFrame,
    mentions: DataFrame,
    entities: DataFrame,
    terms: DataFrame,
    disclosure: Column,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return entity-term co-occurrences per ``serial``, with ``before``/``after`` context hashes.

    Distant co-occurrences are pruned only for pairs that cannot satisfy the policy even with them.
    """
    pair_keys = ["entity", "term"]
    sides = ["before", "after"]
    mentions = mentions.withColumn("context", F.xxhash64("terms"))
    mention_contexts = (F.col("context").alias(side) for side in sides)
    nearby = mentions.select(
        "entity", "serial", F.explode("terms").alias("term"), *mention_contexts
    )

    # Each text contributes one context per distant term, so a second context needs a second text.
    min_texts = min(policy.min_contexts, 2)
    eligible_entities = entities.where(F.col("texts") >= min_texts)
    context_hash = F.xxhash64(F.sort_array(F.collect_set("context"))).alias("context")
    doc_entities = join_lookup(mentions, eligible_entities, ["entity"], "inner")
    doc_entities = (
        doc_entities.groupBy("serial", "entity", "with_entity")
        .agg(context_hash)
        .groupBy("serial")
    )
    doc_entities = doc_entities.agg(
        F.collect_list(F.struct("entity", "with_entity", "context")).alias("held")
    )
    vocabulary_udf = make_text_udf(
        lambda texts: _build_vocabularies(texts, policy.context_words), _VOCABULARY_TYPE
    )
    doc_terms = checkpoint(holders.join(doc_entities, "serial")).withColumn(
        "terms", vocabulary_udf("text")
    )
    cooccurrences = doc_terms.select("serial", "terms", F.inline("held"))
    cooccurrences = cooccurrences.select(
        "entity", "with_entity", "serial", "context", F.inline("terms")
    )

    joint_counts = cooccurrences.groupBy(*pair_keys, "with_entity").agg(
        F.count("*").alias("both")
    )
    pair_stats = joint_counts.where(F.col("both") >= min_texts).join(terms, "term")
    candidates = checkpoint(
        pair_stats.where(disclosure >= policy.threshold).select(*pair_keys)
    )

    term_contexts = (F.xxhash64("context", side).alias(side) for side in sides)
    distant = join_lookup(
        cooccurrences.select(*pair_keys, "serial", *term_contexts),
        candidates,
        pair_keys,
        "left_semi",
    )
    return nearby.unionByName(distant.join(nearby, [*pair_keys, "serial"], "left_anti"))


def _find_revealing_terms(
    docs: DataFrame, holders: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    # The module docstring's formula, rearranged to be exactly 1 when ``both`` equals ``with_term``.
    information_content = F.log(F.lit(docs.count()) / F.col("with_entity"))
    disclosure = 1 + F.try_divide(
        F.log(F.col("both") / F.col("with_term")), information_content
    )

    entities = mentions.groupBy("entity").agg(
        F.count_distinct("serial").alias("with_entity"),
        F.count_distinct("identity.text_hash").alias("texts"),
    )
    entities = checkpoint(entities)
    terms = _compute_document_frequencies(docs)
    num_contexts = F.least(F.count_distinct("before"), F.count_distinct("after")).alias(
        "contexts"
    )
    pairs = _meetings(holders, mentions, entities, terms, disclosure, policy)
    pairs = pairs.groupBy("entity", "term").agg(
        F.count_distinct("serial").alias("both"), num_contexts
    )
    pairs = checkpoint(pairs.where(F.col("contexts") >= policy.min_contexts))
    candidate_terms = checkpoint(
        terms.join(pairs.select("term").distinct(), "term", "left_semi")
    )
    pair_stats = join_lookup(pairs, entities, ["entity"], "inner")
    pair_stats = join_lookup(pair_stats, candidate_terms, ["term"], "inner")

    revealing_pairs = pair_stats.where(disclosure >= policy.threshold)
    max_disclosure = F.max(F.struct(disclosure.alias("disclosure"), "entity"))
    term_scores = revealing_pairs.groupBy("term").agg(max_disclosure.alias("worst"))
    hash_udf = make_text_udf(
        lambda texts: pa.array(_tokenise_terms(texts).hashes().view(np.int64)), "long"
    )
    return term_scores.select(
        "term", hash_udf("term").alias("hash"), "worst.entity", "worst.disclosure"
    )


def _compute_document_frequencies(docs: DataFrame) -> DataFrame:
    """Count the documents containing each ``term`` outside identifiers, as ``with_term``.

    Each batch emits one row per distinct term in that batch, regardless of corpus size.
    """

    def count_chunk(texts: pa.Array) -> pa.Table:
        words = _tokenise_terms(texts)
        indices = _exclude_identifier_words(texts, words, np.arange(len(words.starts)))
        encoded = words.strings(indices).dictionary_encode()
        pairs = np.sort(words.rows[indices] << 32 | encoded.indices.to_numpy())
        doc_counts = np.bincount(pairs[run_starts(pairs)] % 2**32)
        return pa.table({"term": encoded.dictionary, "n": doc_counts})

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partial_counts = pa.concat_tables(
                count_chunk(batch["text"][chunk])
                for chunk in iter_chunks(batch["text"])
            )
            totals = partial_counts.group_by("term", use_threads=False).aggregate(
                [("n", "sum")]
            )
            yield from totals.rename_columns(["term", "n"]).to_batches()

    counts = docs.select(valid_text()).mapInArrow(count_batches, "term string, n long")
    return checkpoint(counts.groupBy("term").agg(F.sum("n").alias("with_term")))


def _with_replacements(terms: DataFrame, taxonomy: DataFrame | None) -> DataFrame:
    if taxonomy is None:
        return terms.select("term", "hash", F.lit("").alias("replacement"))
    unsafe_terms = terms.select(F.col("term").alias("broader"))
    safe_taxonomy = taxonomy.select("term", "broader").join(
        unsafe_terms, "broader", "left_anti"
    )
    replacements = safe_taxonomy.groupBy("term").agg(
        F.min("broader").alias("replacement")
    )
    return (
        terms.select("term", "hash")
        .join(replacements, "term", "left")
        .fillna({"replacement": ""})
    )


def _find_term_occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return identity, start, end and replacement for each term occurrence outside identifiers."""
    bloom_filter = broadcast_bloom_filter(terms, "hash")

    def find_candidates(texts: pa.Array) -> pa.Array:
        words = _tokenise_terms(texts)
        indices = _exclude_identifier_words(
            texts, words, probe_bloom_filter(bloom_filter.value, words.hashes())
        )
        starts, ends = words.places(indices, indices)
        matches = to_struct_array(term=words.strings(indices), start=starts, end=ends)
        return to_list_array(words.rows[indices], len(texts), matches)

    candidates_udf = make_text_udf(
        find_candidates, "array<struct<term: string, start: int, end: int>>"
    )
    candidates = docs.select(
        document_key(), candidates_udf(valid_text()).alias("found")
    )
    candidates = checkpoint(candidates.select("identity", F.inline("found")))
    return join_lookup(candidates, terms, ["term"], "inner").drop("term", "hash")
