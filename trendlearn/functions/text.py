"""Column expressions for cleaning text and parsing CSV lines."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\v\f\r"
_FIRST_VISIBLE_CHAR = "!"

# Regular expressions that behave the same in Java and RE2.
PADDING_PATTERN = r"[ \t-\r]*"
DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"

# Match a CSV field after its comma, and the contents of a quoted field. Possessive quantifiers
# allow fields of any length to match without recursion.
_CSV_FIELD_PATTERN = r',((?:"[^"]*"?)*+[^,]*)'
_QUOTED_FIELD_PATTERN = r'\A"([^"]*(?:""[^"]*)*+)"?'


def strip(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace. Spark's ``trim`` only removes spaces."""
    # Fast path: trimming a character set is slow, and most values have no surrounding whitespace.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = (text >= _FIRST_VISIBLE_CHAR) & (
        last_byte >= F.lit(_FIRST_VISIBLE_CHAR.encode())
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(ASCII_WHITESPACE)))


def has_text(text: Column) -> Column:
    """Check whether ``text`` contains anything but ASCII whitespace. Null input returns null."""
    return (text >= _FIRST_VISIBLE_CHAR) | (
        F.btrim(text, F.lit(ASCII_WHITESPACE)) != ""
    )


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def whole_number(text: Column) -> Column:
    """Parse ``text`` as a bigint if it is 1 to 18 digits with an optional sign, else null."""
    return F.when(matches(text, "[+-]?[0-9]{1,18}"), text.try_cast("bigint"))


def single_digit(text: Column) -> Column:
    """Parse ``text`` as an int if it is exactly one digit, else null."""
    return F.when(matches(text, "[0-9]"), text.try_cast("int"))


def parse_csv_fields(line: Column, indices: Sequence[int]) -> Column:
    """Parse one physical CSV line and return the trimmed fields at the ascending ``indices``.

    Indices past the last field are skipped. A field is quoted only if it starts with a quote.
    Embedded quotes are escaped by doubling, and an unclosed quote runs to the end of the line.
    Backslashes are literal. ``from_csv`` handles stray quotes differently and cannot distinguish
    missing fields from empty ones, both of which affect whether a line is loaded.
    """
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    selected_fields = F.filter(fields, lambda _, index: index.isin(*indices))
    return F.transform(F.transform(selected_fields, _unquote), strip)


def _unquote(field: Column) -> Column:
    content = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    after_closing_quote = F.regexp_replace(field, _QUOTED_FIELD_PATTERN, "")
    return F.when(
        field.startswith('"'), F.concat(content, after_closing_quote)
    ).otherwise(field)
