"""Plain Python reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter, defaultdict

import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").encode().lower().decode()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def windows(sequence, width):
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def shingles(sequence, width):
    return windows(sequence, min(width, len(sequence))) if sequence else []


def deduplicate_passages(docs, width):
    """Yield each document's id, word count, and words outside passages seen under a smaller id."""
    min_doc_ids = {}
    for doc_id, text, *_ in docs:
        for window in windows(words(text), width) if doc_id is not None else []:
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text, *_ in docs:
        tokens, duplicate_indices = words(text), set()
        for start, window in enumerate(windows(tokens, width)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                duplicate_indices.update(range(start, start + width))
        yield doc_id, len(tokens), [
            word for i, word in enumerate(tokens) if i not in duplicate_indices
        ]


def build_language_profile(texts, size):
    counts = Counter()
    for text in texts:
        letters = "".join(
            char.lower()[0] if char.isalpha() else " " for char in text or ""
        )
        for word, count in Counter(letters.split()).items():
            for ngram in [*word, *windows(f" {word} ", 2), *windows(f" {word} ", 3)]:
                counts["".join(ngram)] += count
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def predict_language(text, profiles, size):
    doc_profile = build_language_profile([text], size)
    if not doc_profile or not profiles:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(ngrams.index(g) - rank) if g in ngrams else size
                for rank, g in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, ngrams in profiles.items()
    )
    return lang, 1 - distance / (size * len(doc_profile))


def contamination(docs, benchmark, width):
    """Yield each document's id, tokens, contaminated token indices and matching benchmark ids."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    inverted_index = defaultdict(set)
    for item_id, text in benchmark:
        for window in shingles(tokenize(text), width):
            inverted_index[window].add(item_id)
    lengths = set(map(len, inverted_index))
    for doc_id, text, *_ in docs:
        tokens, hit_indices, item_ids = tokenize(text), set(), set()
        for length in lengths:
            for start, window in enumerate(windows(tokens, length)):
                if window in inverted_index:
                    hit_indices.update(range(start, start + length))
                    item_ids |= inverted_index[window]
        yield doc_id, tokens, hit_indices, sorted(
            str(item) for item in item_ids - {None}
        )


def simhash(text, width=4):
    encoded = (
        " ".join(shingle).encode() for shingle in shingles(words(lower(text)), width)
    )
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in encoded]
    bits = "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int(bits or "0", 2)


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def hamming_components(fingerprints, max_distance):
    pairs = ((a, b) for a in fingerprints for b in fingerprints)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return components(fingerprints, edges)


def near_duplicates(docs):
    """Return each document's id, fingerprint, and the smallest id in its near-duplicate cluster."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text, *_ in docs]
    roots = hamming_components({value for _, value in fingerprints}, 4)
    ids_by_root = defaultdict(set)
    for doc_id, value in fingerprints:
        ids_by_root[roots[value]].add(doc_id)
    min_ids = {
        root: min(group - {None}, default=None) for root, group in ids_by_root.items()
    }
    return [(doc_id, value, min_ids[roots[value]]) for doc_id, value in fingerprints]


def identifiers(text):
    """Return the PII type, start and end of each email, IP address, card and phone number."""

    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value):
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return sum(n - 9 if n > 9 else n for n in weighted) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda v: 12 <= len(extract_digits(v)) <= 19 and is_luhn_valid(v),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    ]
    matches = [
        (match.start(), priority, pii_type, match.end())
        for priority, (pii_type, pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(pii_type, start, end) for start, _, pii_type, end in sorted(matches)]


def compute_source_targets(sizes, weights, budget, max_epochs):
    """Return target word counts per source, redistributing until no source exceeds its cap."""
    capped, total = {}, budget * sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (total - sum(capped.values())) / (
            sum(weights[source] for source in uncapped) or 1
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
