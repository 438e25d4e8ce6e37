"""Column functions against hand-written edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions import (
    digits_as_int,
    mo_code_set,
    normalize_label,
    normalize_location,
    occurrence_timestamp,
    parse_age,
    report_day,
    victim_age_group,
)

OCCURRENCE_CASES = [
    ("2021-06-01T00:00:00.000", "2359", dt.datetime(2021, 6, 1, 23, 59)),
    ("2021-06-01T00:00:00.000", "5", dt.datetime(2021, 6, 1, 0, 5)),
    ("2021-06-01T00:00:00.000", "930", dt.datetime(2021, 6, 1, 9, 30)),
    ("2021-06-01T18:45:00.000", "0100", dt.datetime(2021, 6, 1, 1, 0)),
    ("2020-02-29", "1200", dt.datetime(2020, 2, 29, 12, 0)),
    ("2021-03-14T00:00:00.000", "0230", dt.datetime(2021, 3, 14, 2, 30)),
    ("2021-06-01T00:00:00.000", "", dt.datetime(2021, 6, 1, 0, 0)),
    ("2021-06-01T00:00:00.000", "12345", dt.datetime(2021, 6, 1, 12, 34)),
    ("2021-06-01T00:00:00.000", "2400", None),
    ("2021-06-01T00:00:00.000", "1260", None),
    ("2021-06-01T00:00:00.000", "9:30", None),
    ("2021-02-30T00:00:00.000", "1200", None),
    ("2021-06-01 00:00:00", "1200", None),
    ("2021-6-1", "1200", None),
    (" 2021-06-01", "1200", None),
    ("06/01/2021 12:00:00 AM", "1200", None),
]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_occurrence_timestamp(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    df = spark.createDataFrame([(d, t) for d, t, _ in OCCURRENCE_CASES], "d string, t string")
    got = [r.ts for r in df.select(occurrence_timestamp(F.col("d"), F.col("t")).alias("ts")).collect()]
    assert got == [want for _, _, want in OCCURRENCE_CASES]
    spark.conf.unset("spark.sql.session.timeZone")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_does_not_depend_on_ansi_mode(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("2021-02-30T00:00:00.000", "2400", "n/a")], "d string, t string, a string")
        row = df.select(
            occurrence_timestamp(F.col("d"), F.col("t")).alias("ts"), parse_age(F.col("a")).alias("age")
        ).first()
        assert row.ts is None and row.age is None
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


AGE_CASES = {
    "Child (0-12)": ["-2", "0", "12", "12.7", "-0.5", "+3"],
    "Teen (13-17)": ["13", "17"],
    "Young Adult (18-24)": ["18", "24"],
    "Adult (25-44)": ["25", " 25 ", "44", "025"],
    "Middle Aged (45-64)": ["45", "64"],
    "Senior (65+)": ["65", "120"],
    "UNKNOWN": [None, "", "n/a", "1e1", "99999999999", "12.", ".5", "\t12", "1 2"],
}


def test_age_bands(spark):
    cases = [(v, band) for band, values in AGE_CASES.items() for v in values]
    df = spark.createDataFrame(cases, "v string, band string")
    rows = df.select("v", "band", victim_age_group(F.col("v")).alias("got")).collect()
    assert [(r.v, r.got) for r in rows] == [(r.v, r.band) for r in rows]


def test_parse_age_whole_part(spark):
    df = spark.createDataFrame([("12.5",), (" 7 ",), ("-1",), ("2147483647",), ("2147483648",)], "v string")
    assert [r.a for r in df.select(parse_age(F.col("v")).alias("a")).collect()] == [12, 7, -1, 2147483647, None]


LABEL_CASES = [
    (" a b ", "A B"),
    (None, None),
    ("  ", ""),
    ("\ta", "\tA"),
    (" a", " A"),
    ("no weapon", "NO WEAPON"),
    ("straße", "STRASSE"),
    ("cañada  norte ", "CAÑADA  NORTE"),
]


def test_normalize_label(spark):
    df = spark.createDataFrame(LABEL_CASES, "v string, want string")
    for r in df.select("want", normalize_label(F.col("v")).alias("got")).collect():
        assert r.got == r.want


def test_normalize_location(spark):
    cases = [
        ("  100  N\tMAIN  st ", "100 N MAIN ST"),
        ("", None),
        (" \t ", None),
        (None, None),
        ("1 a", "1 A"),
    ]
    df = spark.createDataFrame(cases, "v string, want string")
    for r in df.select("want", normalize_location(F.col("v")).alias("got")).collect():
        assert r.got == r.want


def test_mo_code_set(spark):
    cases = [
        ("0100 0344  0100 1822", [100, 344, 1822]),
        (" 12 abc 12345 0007 ", [7, 12]),
        (None, []),
        ("", []),
        ("0100\t0200", []),
    ]
    df = spark.createDataFrame(cases, "v string, want array<int>")
    for r in df.select("want", mo_code_set(F.col("v")).alias("got")).collect():
        assert r.got == r.want


def test_report_day_and_codes(spark):
    df = spark.createDataFrame(
        [("2021-06-01T00:00:00.000", "01"), ("2021-02-30T00:00:00.000", "1"), ("06/01/2021", "x1"), (None, "1234567890")],
        "d string, c string",
    )
    rows = df.select(report_day(F.col("d")).alias("day"), digits_as_int(F.col("c")).alias("code")).collect()
    assert [r.day for r in rows] == [dt.date(2021, 6, 1), None, None, None]
    assert [r.code for r in rows] == [1, 1, None, None]
