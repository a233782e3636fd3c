"""Scalar functions and row preparation on small rows, odd ones included."""

import pytest

from statforge.functions import scalar


def test_parsing_numbers(spark):
    texts = [" 12.5 ", "N/A", None, "1e3", "1.2.3", "NaN", "Infinity", "", "-.5", "7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(scalar.to_numeric("t")).collect()]
    assert got == [12.5, None, None, 1000.0, None, None, None, None, -0.5, 7.0]
    whole = [r[0] for r in df.select(scalar.is_whole_number("t")).collect()]
    assert whole == [False, False, False, False, False, False, False, False, False, True]


def test_decode_map_recode_indicator(spark):
    df = spark.createDataFrame([(0, "a", "x"), (3, "h", "y"), (-1, "z", None), (None, None, "x")], "c int, f string, w string")
    row = df.select(
        scalar.decode_ordinal("c", ["L0", "L1", "L2", "L3"]).alias("d"),
        scalar.map_values("f", {"a": 1, "h": 8}).alias("m"),
        scalar.recode("w", {"x": "X"}, default="other").alias("r"),
        scalar.indicator("w", "x").alias("i"),
        scalar.binarize("c", 1).alias("b"),
    ).collect()
    assert [tuple(r) for r in row] == [
        ("L0", 1, "X", 1, 0), ("L3", 8, "other", 0, 1), (None, None, None, 0, 0), (None, None, "X", 1, 0)
    ]


def test_triangles_and_rounding(spark):
    df = spark.createDataFrame([(3.0, 4.0, 5.0), (1.0, 2.0, 3.0), (1.0, 1.0, 5.0)], "a double, b double, c double")
    got = [r[0] for r in df.select(scalar.triangle_area_sides("a", "b", "c")).collect()]
    assert got == [pytest.approx(6.0), None, None]
    # the binary value of 1.005 lies just below the half, so it rounds down
    r = spark.createDataFrame([(1.005,), (-2.5,), (0.125,)], "x double").select(scalar.round_half_away("x", 2)).collect()
    assert [x[0] for x in r] == [pytest.approx(1.0), pytest.approx(-2.5), pytest.approx(0.13)]


def test_format_label(spark):
    df = spark.createDataFrame([("Stunting", 175)], "m string, n int")
    assert df.select(scalar.format_label("%s (n = %d)", "m", "n")).first()[0] == "Stunting (n = 175)"
