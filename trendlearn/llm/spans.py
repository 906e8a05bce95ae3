"""Stretches of a text, from code point ``start`` up to but not including ``end``."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlearn.llm.batches import make_text_udf


def _rewrite(text: str, spans: list[dict]) -> str:
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done : span["start"]], span.get("replacement") or ""]
        done = max(done, span["end"])
    return "".join(parts) + text[done:]


def rewrite_texts(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Cut out each text's spans, given by ascending start, or put in their ``replacement``.

    Overlapping spans go together, under the replacement of the first.
    """
    texts = texts.cast(pa.string())
    changed = pc.greater(pc.list_value_length(spans), 0).fill_null(False)
    new = map(
        _rewrite, texts.filter(changed).to_pylist(), spans.filter(changed).to_pylist()
    )
    return pc.replace_with_mask(texts, changed, pa.array(new, pa.string()))


def replace_spans(text: Column, spans: Column) -> Column:
    """``rewrite_texts`` as a column function."""
    return make_text_udf(rewrite_texts, "string")(text, spans)


def count_covered_words(spans: Column) -> Column:
    """How many words a list of disjoint word spans holds."""
    return F.aggregate(
        spans["n_words"], F.lit(0).cast("long"), lambda total, n: total + n
    )
