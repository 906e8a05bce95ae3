"""Test column expressions against Python equivalents, and NumPy helpers against brute force."""

import csv
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tests.compare import rows_of
from trendlearn.functions.numbers import round_to_hundredths, two_decimals
from trendlearn.functions.text import (
    ASCII_WHITESPACE,
    parse_csv_fields,
    has_text,
    strip,
    whole_number,
)
from trendlearn.functions.vectors import (
    compute_vector_stats,
    is_complete,
    pack_features,
    to_matrix,
    to_packed,
)


def evaluate(spark, values, *column_fns):
    df = spark.createDataFrame(pa.table({"value": values}))
    columns = (fn(F.col("value")) for fn in column_fns)
    return rows_of(
        df.select(*(column.alias(f"r{i}") for i, column in enumerate(columns)))
    )


def enumerate_strings(alphabet, max_length):
    lengths = range(1, max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def test_rounding_and_formatting_use_exact_binary_value(spark):
    rng = random.Random(0)
    values = [
        0.0,
        0.125,
        0.375,
        2.675,
        1000.005,
        999.995,
        -0.001,
        2.0**46 - 0.375,
        1e20,
        2.0**70,
    ]
    values += [
        part / total * 100
        for total in (160, 800, 4000, 20000)
        for part in range(-99, 2500)
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.uniform(-4, 21) for _ in range(10_000)]
    values += [rng.randrange(10**17) / 1000 for _ in range(5000)]
    expected = [(float(f"{value:.2f}"), f"{value:.2f}") for value in values]
    assert evaluate(spark, values, round_to_hundredths, two_decimals) == expected


def test_csv_parsing_matches_python_csv_reader(spark):
    lines = enumerate_strings('a", \\', 6) + ['"' + '""é,' * 30_000 + '",last']
    expected = [
        ([field.strip() for field in next(csv.reader([line]))],) for line in lines
    ]
    assert (
        evaluate(spark, lines, lambda line: parse_csv_fields(line, range(7)))
        == expected
    )


def test_only_requested_csv_fields_are_returned(spark):
    actual = evaluate(
        spark, ["a,b,c,d", "a,b", ""], lambda line: parse_csv_fields(line, [0, 2])
    )
    assert actual == [(["a", "c"],), (["a"],), ([""],)]


def test_only_ascii_whitespace_is_stripped(spark):
    texts = ["", *enumerate_strings(f"{ASCII_WHITESPACE}a\x00\x1f\xa0 é", 3)]
    stripped = [text.strip(ASCII_WHITESPACE) for text in texts]
    expected = [(text, text != "") for text in stripped]
    assert evaluate(spark, [*texts, None], strip, has_text) == [*expected, (None, None)]


def test_integer_parsing_accepts_at_most_18_ascii_digits(spark):
    cases = {"+12": 12, "-0012": -12, "9" * 18: 10**18 - 1}
    cases |= dict.fromkeys(["", "+", "1" * 19, "12.0", "1e3", "12\n", "1_000", "١٢"])
    assert evaluate(spark, list(cases), whole_number) == [
        (value,) for value in cases.values()
    ]


def test_is_complete_requires_expected_length_and_no_nulls(spark):
    vectors = [
        [0, 1],
        [-1, 1],
        [-1, None],
        [None, 1],
        [None, None],
        [1],
        [1, 2, 3],
        [],
        None,
    ]
    actual = evaluate(spark, vectors, lambda vector: is_complete(vector, 2))
    assert [bool(complete) for (complete,) in actual] == [True, True] + [False] * 7


def test_packing_is_lossless_and_uses_one_byte_per_greyscale_value(spark):
    matrix = np.array([[0, 255, 7], [0, 256, 7], [-1, 0, 0], [0.5, 1e300, 2]])
    assert np.array_equal(to_matrix(to_packed(matrix)), matrix)
    assert [len(raw) for raw in to_packed(matrix).to_pylist()] == [4, 25, 25, 25]
    df = spark.createDataFrame(pa.table({"features": matrix.tolist()}))
    assert (compute_vector_stats(pack_features(df)), compute_vector_stats(df)) == (
        (4, 3, 3 + 3 * 24),
        (4, 3, 4 * 24),
    )
    assert np.array_equal(to_matrix(to_packed(matrix[::-1])[1:]), matrix[-2::-1])
