import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from starloom.functions import (
    compose_label,
    date_to_sas_day,
    lenient_int,
    lenient_long,
    month_start,
    precedence_branch,
    resolve_precedence,
    sas_day_flag,
    sas_to_date_or_month_start,
    sas_to_date_or_null,
)

TEXT_CASES = [
    ("20566.0", 20566),
    ("20566", 20566),
    (" 20566", 20566),
    ("20566 ", 20566),
    ("20566.00", 20566),
    ("-1.9", -1),
    ("+7", 7),
    ("2.0566e+04", None),
    ("1e3", None),
    ("12d", None),
    (".5", None),
    ("", None),
    ("NaN", None),
    ("n/a", None),
    ("XM01", None),
    ("3000000000", None),
    (None, None),
]


def test_lenient_int_text(spark):
    df = spark.createDataFrame([(s,) for s, _ in TEXT_CASES], "s string")
    got = [r[0] for r in df.select(lenient_int("s", StringType())).collect()]
    assert got == [e for _, e in TEXT_CASES]


def test_lenient_long_keeps_eleven_digits(spark):
    df = spark.createDataFrame([("55000000001.0",), (" 55000000001 ",)], "s string")
    assert [r[0] for r in df.select(lenient_long("s")).collect()] == [55000000001, 55000000001]


def test_lenient_int_double(spark):
    values = [20566.0, 20566.9, -1.9, 3e9, float("nan"), float("inf"), None]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(lenient_int("d", DoubleType())).collect()]
    assert got == [20566, 20566, -1, None, None, None, None]


@settings(max_examples=40, deadline=None)
@given(st.integers(min_value=-(2**31), max_value=2**31 - 1), st.sampled_from(["", ".0", ".25"]), st.sampled_from(["", " "]))
def test_lenient_int_round_trips_integers(spark, n, frac, pad):
    text = f"{pad}{n}{frac}{pad}"
    assert spark.range(1).select(lenient_int(F.lit(text))).first()[0] == n


def test_day_bounds_and_fallbacks(spark):
    rows = [(0, 2016, 4), (20566, 2016, 4), (20820, 2016, 4), (20821, 2016, 4), (-1, 2016, 4), (None, 2016, 4), (None, 2016, 13), (None, None, 4)]
    df = spark.createDataFrame(rows, "d int, y int, m int")
    out = df.select(
        sas_day_flag("d", 20820).alias("flag"),
        sas_to_date_or_month_start("d", "y", "m", 20820).alias("arr"),
    ).collect()
    assert [r.flag for r in out] == [1, 1, 1, None, None, -1, -1, -1]
    assert [r.arr for r in out] == [
        dt.date(1960, 1, 1),
        dt.date(2016, 4, 22),
        dt.date(2017, 1, 1),
        dt.date(2016, 4, 1),
        dt.date(2016, 4, 1),
        dt.date(2016, 4, 1),
        None,
        None,
    ]


def test_departure_bounds(spark):
    df = spark.createDataFrame([(36525,), (36526,), (-1,), (None,)], "d int")
    got = [r[0] for r in df.select(sas_to_date_or_null("d", 36525)).collect()]
    assert got == [dt.date(2060, 1, 1), None, None, None]


def test_date_to_sas_day(spark):
    df = spark.createDataFrame([(dt.date(2017, 1, 1),), (dt.date(2060, 1, 1),), (dt.date(1959, 12, 31),)], "d date")
    assert [r[0] for r in df.select(date_to_sas_day("d")).collect()] == [20820, 36525, -1]


def test_month_start_rejects_bad_parts(spark):
    df = spark.createDataFrame([(2016, 2), (2016, 0), (10000, 1), (0, 1)], "y int, m int")
    assert [r[0] for r in df.select(month_start("y", "m")).collect()] == [dt.date(2016, 2, 1), None, None, None]


def test_compose_label_skips_nulls(spark):
    df = spark.createDataFrame([("A", "B", "C"), ("A", None, "C"), (None, None, None)], "a string, b string, c string")
    assert [r[0] for r in df.select(compose_label("a", "b", "c")).collect()] == ["A, B, C", "A, C", ""]


@pytest.mark.parametrize(
    "curated, web, location, branch",
    [
        ("NEW YORK, NY", None, "NEW YORK, NY", "curated_only"),
        (None, "Web label", "Web label", "web_only"),
        ("Collapsed (LAX) 2010", "Web label", "Web label", "placeholder_replaced"),
        ("No PORT Code (ZZZ)", "Web label", "Web label", "placeholder_replaced"),
        ("No Port Code (ZZZ)", "Web label", "No Port Code (ZZZ)", "curated_kept"),
        ("Collapsed (LAX) 2010", None, "Collapsed (LAX) 2010", "curated_only"),
        ("SAN FRANCISCO, CA", "Web label", "SAN FRANCISCO, CA", "curated_kept"),
    ],
)
def test_precedence(spark, curated, web, location, branch):
    df = spark.createDataFrame([(curated, web)], "c string, w string")
    r = df.select(resolve_precedence("c", "w").alias("l"), precedence_branch("c", "w").alias("b")).first()
    assert (r.l, r.b) == (location, branch)


def test_lenient_long_double_range(spark):
    values = [-(2.0**63), 2.0**63, -(2.0**63) - 4096.0, 55000000001.0, -0.5]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(lenient_long("d", DoubleType())).collect()]
    assert got == [-(2**63), None, None, 55000000001, 0]


def test_lenient_int_double_edges(spark):
    values = [2147483647.9, 2147483648.0, -2147483648.9, -2147483649.0, float("-inf")]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(lenient_int("d", DoubleType())).collect()]
    assert got == [2147483647, None, -2147483648, None, None]
