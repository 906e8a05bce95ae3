"""Builders for small test corpora. All texts, addresses and numbers are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "identity",
        "bucket",
        "key",
        "copy",
        "size",
        "offset",
        "run",
        "part",
        "spans",
    ),
    *(
        "items",
        "found",
        "guess",
        "fingerprint",
        "leader",
        "uses",
        "place",
        "digest",
        "a.b",
    ),
)

SYLLABLES = {
    "aa": ["ka", "ri", "to", "mu", "ne", "sa"],
    "bb": ["é", "oux", "lé", "ç", "vre", "on"],
    "cc": ["ж", "да", "ло", "ми", "ст", "ры"],
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def table(rows: list[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def with_conflicting_columns(arrow_table: pa.Table) -> pa.Table:
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array(["extra"] * len(arrow_table), pa.string())
        )
    return arrow_table


def make_edge_case_benchmark() -> list[tuple]:
    shared_passage = generate_text(901, 14)
    return [
        (2, f"{shared_passage} {generate_text(902, 12)}"),
        (10, f"{generate_text(903, 11)}, {shared_passage.upper()}!"),
        (10, generate_text(904, 10, "bb")),
        (7, "Zebra-crossing 42"),
        (None, generate_text(905, 12)),
        (8, None),
        (9, "?!"),
    ]


def make_edge_case_documents() -> list[tuple]:
    """Return regular documents plus nulls, blanks, duplicate texts/rows/ids and very long texts."""
    langs = list(SYLLABLES)
    sources = ["hot", "hot", "é", "B", None]
    rows = [
        (
            3 * n - 40,
            generate_text(n, 5 + 7 * n, langs[n % 3]),
            langs[n % 3],
            sources[n % 5],
        )
        for n in range(45)
    ]
    benchmark = make_edge_case_benchmark()
    passage = generate_text(500, 60)
    long_text = generate_text(501, 180_000)
    edge_case_texts = [
        *(None, "", " \t\r\n", "123 456", "ka", "KA\x0bri", "ka ri   to\x00 😀 mu"),
        *[rows[30][1]] * 4,
        rows[42][1] + " extra",
        rows[42][1].upper().replace(" ", "\n  "),
        f"{generate_text(502, 20)} {passage} é {passage}",
        f"😀 {passage}\t{generate_text(503, 20)} {passage}",
        "ka " * 40,
        "ka " * 30,
        "é" * 70_000,
        long_text,
        f"{generate_text(504, 9)} {long_text[5000:5400]} ne {long_text[-300:]}",
        f"é {benchmark[0][1].title()}. {generate_text(505, 30)} ZEBRA crossing (42)",
        f"{benchmark[2][1]} {benchmark[4][1]} {generate_text(506, 25)}",
        " ".join(benchmark[1][1].split()[:9]),
        f"é {generate_text(507, 8)} ka.ri@example.com, 10.0.0.1 4111 1111 1111 1111 or +1 (202) 555-0100",
    ]
    rows += [(200 + n, text, "aa", "hot") for n, text in enumerate(edge_case_texts)]
    rows += [rows[20], rows[20], (rows[21][0], generate_text(508, 40), "aa", "B")]
    rows += [
        (None, rows[33][1], None, None),
        (None, generate_text(509, 30), "aa", "B"),
        (None,),
    ]
    rows += [
        (2**63 - 1, rows[36][1], None, "é"),
        (-(2**63), generate_text(510, 20), "aa", "B"),
    ]
    return [
        tuple(row.values())
        for row in table([*rows, (300, None, None, "mute")]).to_pylist()
    ]


def write_tables(data_dir, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)
