"""Test column expressions on hand-picked values."""

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_equal
from pyspark.sql import functions as F

from seqforge.functions.numbers import (
    plain_decimal,
    to_double,
    to_integer,
    to_vector_value,
)
from seqforge.functions.sampling import is_held_out, uniform
from seqforge.functions.text import split_fields, words
from seqforge.functions.vectors import positional_encoding, positional_encoding_matrix


def evaluate(spark, column_fn, values, dtype="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_integer_parsing_is_strict(spark):
    valid = {
        "7": 7,
        "+7": 7,
        "-007": -7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        "",
        " 7",
        "7 ",
        "7\n",
        "1.0",
        "1e3",
        "2147483648",
        "+-1",
        "٣",
        "7L",
        None,
    ]
    assert evaluate(spark, to_integer, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_vector_values_allow_padding_and_suffixes_but_plain_doubles_do_not(spark):
    valid = {
        "5": 5.0,
        "5.": 5.0,
        "-.5": -0.5,
        "1E-2": 0.01,
        "NaN": math.nan,
        "-Infinity": -math.inf,
    }
    vector_only = {" 1\t": 1.0, "2d": 2.0, "1.1F": 1.1, "1e1f ": 10.0}
    invalid = ["", ".", "e5", "1e", "nan", "inf", "NaNd", "0x1p3", '"1"', "1 2", "1dd"]
    texts = [*valid, *vector_only, *invalid]
    nulls = [None] * len(invalid)
    assert_equal(
        evaluate(spark, to_vector_value, texts),
        [*valid.values(), *vector_only.values(), *nulls],
    )
    assert_equal(
        evaluate(spark, to_double, texts), [*valid.values(), *[None] * 4, *nulls]
    )


def test_plain_decimal_uses_shortest_round_trip_representation(spark):
    rng = np.random.default_rng(0)
    samples = rng.normal(size=200) * 10.0 ** rng.integers(-30, 30, 200)
    values = [
        0.01,
        0.002,
        1e-7,
        1.0,
        250.0,
        -2.5,
        0.0,
        0.1 + 0.2,
        2e23,
        1e-300,
        *samples.tolist(),
    ]
    expected = [np.format_float_positional(value, trim="-") for value in values]
    assert evaluate(spark, plain_decimal, values, "double") == expected


def test_only_trailing_empty_fields_are_dropped(spark):
    fields = evaluate(
        spark, lambda text: split_fields(text, ","), [",a,,b,,", '"a,b", ', ",,"]
    )
    assert fields == [["", "a", "", "b"], ['"a', 'b"', " "], [""]]


def test_words_are_lowercased_and_preserve_accents(spark):
    assert evaluate(spark, words, ["Été, ete x_1²", None]) == [
        ["été", "ete", "x", "1²"],
        None,
    ]


def test_positional_encoding_uses_distinct_wavelength_per_dimension(spark):
    expected = [
        [0, 1, 0, 1],
        [0.841471, 0.99995, 0.0001, 1],
        [0.909297, 0.9998, 0.0002, 1],
    ]
    encoded = evaluate(
        spark, lambda pos: positional_encoding(pos, 4), range(3), "bigint"
    )
    assert_allclose(encoded, expected, atol=1e-6)
    assert_allclose(positional_encoding_matrix(3, 4), encoded, atol=1e-15)


def test_sampling_is_uniform_and_independent_across_seeds_and_purposes(spark):
    held_out = is_held_out("id", seed=1)
    conditions = [
        held_out,
        held_out & is_held_out("id", seed=2),
        held_out & (uniform("other", 1, "id") < 0.2),
    ]
    fractions = (
        spark.range(200_000)
        .select(*[F.avg(condition.cast("int")) for condition in conditions])
        .first()
    )
    assert list(fractions) == pytest.approx([0.2, 0.04, 0.04], abs=0.003)
