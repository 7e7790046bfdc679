"""Column functions: strict event-time parsing, UTC parts, vowels and lines."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.text import line_array, vowel_count
from tidewater.functions.time import archive_hour, date_parts, epoch_seconds, parse_event_time, time_parts, utc_day, utc_hour_start
from tidewater.session import conf_override


def _one(spark, text, *exprs):
    df = spark.createDataFrame([(text,)], "s string")
    return df.select(*exprs).first()


@pytest.mark.parametrize(
    "text,epoch,parts",
    [
        ("2024-01-01T00:00:00Z", 1704067200, (2024, 1, 1, 0, 0, 0)),
        ("2024-02-29T23:59:59Z", 1709251199, (2024, 2, 29, 23, 59, 59)),
        ("2023-12-31T23:00:05Z", 1704063605, (2023, 12, 31, 23, 0, 5)),
    ],
)
def test_parse_and_parts(spark, text, epoch, parts):
    t = parse_event_time("s")
    cols = [epoch_seconds(t).alias("ts")] + [c.alias(n) for n, c in {**date_parts(t), **time_parts(t)}.items()]
    row = _one(spark, text, *cols)
    assert row["ts"] == epoch
    assert (row["year"], row["month"], row["day"], row["hour"], row["minute"], row["second"]) == parts


@pytest.mark.parametrize(
    "text",
    [
        "junk",
        "2024-02-30T00:00:00Z",
        "2024-01-01T00:00:00.123Z",
        "2024-01-01T00:00:00+02:00",
        "2024-01-01T00:00:00+00:00",
        " 2024-01-01T00:00:00Z",
        "2024-01-01T00:00:00Z ",
        "2024-01-01T00:00:00Z\n",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:60Z",
        "2024-13-01T00:00:00Z",
        "2024/01/05 10:11:12",
        "2024-1-01T00:00:00Z",
        None,
    ],
)
def test_parse_rejects_everything_else(spark, text):
    row = _one(spark, text, parse_event_time("s").alias("t"))
    assert row["t"] is None


def test_values_do_not_depend_on_session_zone(spark):
    t = parse_event_time("s")
    cols = [epoch_seconds(t).alias("ts"), *[c.alias(n) for n, c in time_parts(t).items()], utc_day(t).alias("d")]
    with conf_override(spark, "spark.sql.session.timeZone", "America/New_York"):
        row = _one(spark, "2024-03-10T02:30:00Z", *cols)
    assert row["ts"] == 1710037800
    assert (row["hour"], row["minute"]) == (2, 30)
    assert row["d"] == dt.date(2024, 3, 10)


def test_hour_start_and_archive_hour(spark):
    df = spark.createDataFrame([("2024-01-05T13:02:09Z", "year=2024/month=01/day=05/hour=7/2024-01-05-7.json.gz")], "s string, p string")
    row = df.select(
        F.unix_seconds(utc_hour_start(parse_event_time("s"))).alias("h"), F.unix_seconds(archive_hour("p")).alias("a")
    ).first()
    assert row["h"] == 1704459600
    assert row["a"] == 1704438000


@pytest.mark.parametrize(
    "text,expected",
    [("AEIOU y", 5), ("\u00e9", 0), ("e\u0301", 1), ("\u0130", 0), ("", 0), (None, None), ("Queue", 4), ("\uff41", 0)],
)
def test_vowel_count(spark, text, expected):
    assert _one(spark, text, vowel_count("s").alias("v"))["v"] == expected


@pytest.mark.parametrize(
    "text,lines",
    [
        ("", []),
        ("a\n", ["a"]),
        ("a\n\n", ["a", ""]),
        ("a\r\nb", ["a", "b"]),
        ("a\rb\x0bc\x0cd\x1ce\x1df\x1eg\x85h\u2028i\u2029j", list("abcdefghij")),
        ("\n", [""]),
        ("a\r\n\r\nb\r\n", ["a", "", "b"]),
        ("  tab\tkept  ", ["  tab\tkept  "]),
        (None, None),
    ],
)
def test_line_array(spark, text, lines):
    assert _one(spark, text, line_array("s").alias("l"))["l"] == lines


_LINE_ALPHABET = st.sampled_from(list("aeiouAEIOUxyz \t\u00e9\u0130\u0301") + ["\n", "\r", "\r\n", "\x0b", "\x0c", "\x1c", "\x1d", "\x1e", "\x85", "\u2028", "\u2029"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(_LINE_ALPHABET, max_size=12).map("".join), min_size=1, max_size=8))
def test_lines_and_vowels_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r["i"]: (r["l"], r["v"]) for r in df.select("i", line_array("s").alias("l"), vowel_count("s").alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i][0] == t.splitlines()
        assert got[i][1] == sum(1 for ch in t if ch in "aeiouAEIOU")
