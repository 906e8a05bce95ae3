"""DuckDB SQL fragments shared by the jobs' reference queries.

The queries favour simplicity over scalability. They read each table in the data directory through
a view of the same name.
"""

_WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_TEXT_FIELDS = ("video_id", "category", "country")


def trim_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing ASCII whitespace from ``expr``."""
    return f"trim({expr}, {_WHITESPACE})"


def parse_bigint(expr: str) -> str:
    """Return SQL that parses ``expr`` as a bigint, or null if it is invalid.

    A plain cast would also accept decimals and exponents.
    """
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]{{1,18}}') THEN {expr}::bigint END"


def pct(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded to two decimals; null when ``denominator`` is 0."""
    return f"printf('%.2f', ({numerator})::double / nullif({denominator}, 0)::double * 100)::double"


def log_rows(*fields: str) -> str:
    """Return SQL selecting ``row_id, video_id, country`` and ``fields`` from the trending log.

    Rows with a null or blank value in ``video_id``, ``country`` or any of ``fields`` are dropped.
    """
    names = ("video_id", "country", *fields)
    exprs = (
        f"nullif({trim_whitespace(name)}, '')" if name in _TEXT_FIELDS else name
        for name in names
    )
    columns = ", ".join(f"{expr} AS {name}" for expr, name in zip(exprs, names))
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in names)
    return f"SELECT * FROM (SELECT row_id, {columns} FROM trending_log) WHERE {all_not_null}"


_QUOTED = '^"((?:[^"]|"")*)"?'

# Parse each raw trending CSV line into a list of trimmed ``fields``; empty fields become null.
CSV_RECORDS = f"""
SELECT *, {parse_bigint("fields[9]")} AS views,
       fields[1] AS video_id, fields[6] AS category, fields[18] AS country
FROM (
    SELECT *, list_transform(
        list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
            lambda raw: replace(regexp_extract(raw, '{_QUOTED}', 1), '""', '"')
                || regexp_replace(raw, '{_QUOTED}', '')),
        lambda field: nullif({trim_whitespace("field")}, '')) AS fields
    FROM trending_lines)
"""

VALID_RECORD_PREDICATE = " AND ".join(
    f"{name} IS NOT NULL" for name in (*_TEXT_FIELDS, "views")
)

IMAGES = """
SELECT * FROM digit_images
WHERE split IN ('train', 'test') AND len(pixels) = 784 AND list_count(pixels) = 784
"""

LABELS = "SELECT DISTINCT image_id, label FROM digit_labels WHERE label BETWEEN 0 AND 9"

LABELLED_IMAGES = f"SELECT * FROM ({IMAGES}) JOIN ({LABELS}) USING (image_id)"
