"""Column functions on small invented values, including awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchframe.functions.dates import extract_match_date, iso_date
from matchframe.functions.events import event_minute, event_tokens, event_type, parsed_tokens
from matchframe.functions.numbers import parse_grouped_int, parse_strict_int, parse_truncated_int, ratio_2dp
from matchframe.functions.stages import stage_bucket, stage_round
from matchframe.functions.text import clean_text, contains_ascii_ci, equals_ascii_ci


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw, expected", [
    (" USA ", "USA"), ("\tPimia\n", "Pimia"), ("NaN", None), ("none", None), ("", None), ("   ", None),
    (None, None), ("nan x", "nan x"), ("Renenneé", "Renenneé"),
])
def test_clean_text(spark, raw, expected):
    assert one(spark, clean_text, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("1.865.040", 1865040), ("71,633", 71633), ("3,587,538", 3587538), ("590.549", 590549), ("12", 12),
    (" 0 ", 0), ("abc", None), ("3.587.538,5", None), ("1.2345", None), ("1,86,040", None), ("", None),
    (None, None), ("-5", None), ("99999999999999999999", None),
])
def test_grouped_int(spark, raw, expected):
    assert one(spark, parse_grouped_int, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("2.9", 2), ("2.0", 2), ("x", 0), (None, 0), ("-1.7", -1), (" 3 ", 3), ("", 0), ("2d", 0), ("2f", 0), ("0x1p3", 0),
    ("1e1", 10), (".5", 0),
])
def test_truncated_score(spark, raw, expected):
    assert one(spark, parse_truncated_int, raw) == expected


@pytest.mark.parametrize("raw, expected", [("12", 12), ("-1", -1), ("2.5", None), ("abc", None), ("+3", None)])
def test_strict_int(spark, raw, expected):
    assert one(spark, parse_strict_int, raw) == expected


@pytest.mark.parametrize("g, m, expected", [
    (1, 8, 0.13), (3, 8, 0.38), (146, 38, 3.84), (0, 5, 0.0), (5, 0, None), (None, 3, None), (7, 3, 2.33),
    (-1, 8, -0.13), (2, -1, -2.0),
])
def test_ratio_half_away_from_zero(spark, g, m, expected):
    df = spark.createDataFrame([(g, m)], "g long, m long")
    assert df.select(ratio_2dp(F.col("g"), F.col("m"))).first()[0] == expected


@pytest.mark.parametrize("raw, expected", [
    ("13 Jul 1930 - 15:00", dt.date(1930, 7, 13)), ("1930-07-13", dt.date(1930, 7, 13)),
    ("17 June 1970 - 16:00", dt.date(1970, 6, 17)), ("1930-13-45", None), ("2018-13-02", None),
    ("", None), (None, None), ("31 Feb 2010 - 13:00", None), ("09 Sept 2018", dt.date(2018, 9, 9)),
    ("garbage", None),
])
def test_match_date(spark, raw, expected):
    assert one(spark, extract_match_date, raw) == expected


def test_iso_date_rejects_impossible_days(spark):
    assert one(spark, iso_date, "2021-02-29") is None
    assert one(spark, iso_date, "2020-02-29") == dt.date(2020, 2, 29)


@pytest.mark.parametrize("raw, expected", [
    (" Semi-Finals ", 4), ("Group A", None), ("GROUP STAGE", 1), ("group stage c", 1), ("Final", 6),
    ("Play-off for third place", 5), ("Round of 16 ", 2), ("Quarter-finals", 3), (None, None),
])
def test_stage_round(spark, raw, expected):
    assert one(spark, stage_round, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("Final", "final"), (" final ", " final "), ("Semi-finals", "semi"), ("Quarter-finals", "quarter"),
    ("Round of 16", "round_of_16"), ("Match for third place", "third"), ("Group B", "group"),
    ("First round", "First round"), ("Third place group", "third"),
])
def test_stage_bucket(spark, raw, expected):
    assert one(spark, stage_bucket, raw) == expected


@pytest.mark.parametrize("token, kind, minute", [
    ("G23", "goal", 23), ("OG12", "own_goal", 12), ("P(pen)90", "penalty_goal", 90), ("G90+2", "goal", 90),
    ("P45", "penalty_goal", 45), ("Y2R77", "red_card", 77), ("Y2R", "red_card", None), ("X46", None, None),
    ("G", "goal", None), ("G121", "goal", 121), ("PG", "penalty_goal", None), ("r5", "red_card", 5),
    ("I46", None, None), ("y90+4", "yellow_card", 90),
])
def test_event_token(spark, token, kind, minute):
    assert one(spark, event_type, token) == kind
    assert one(spark, event_minute, token) == minute


def test_event_tokens_split_and_strip(spark):
    df = spark.createDataFrame([("  G23' G67'\tY88' '' ",)], "e string")
    assert df.select(event_tokens(F.col("e"))).first()[0] == ["G23", "G67", "Y88"]
    parsed = df.select(parsed_tokens(F.col("e"))).first()[0]
    assert [(p.event_type, p.minute, p.reason) for p in parsed] == [
        ("goal", 23, None), ("goal", 67, None), ("yellow_card", 88, None)]


def test_ascii_only_case_folding(spark):
    df = spark.createDataFrame([("Beløvia", "BELØVIA"), ("Renenneé", "RENENNEÉ"), ("New X", "new x")],
                               "a string, b string")
    got = [r[0] for r in df.select(equals_ascii_ci(F.col("a"), F.col("b"))).collect()]
    assert got == [False, False, True]


def test_contains_keeps_wildcards_and_backslash(spark):
    df = spark.createDataFrame([("North Belsolora",), ("Ethay",), ("a\\b",)], "n string")
    def hits(needle):
        return [r[0] for r in df.filter(contains_ascii_ci(F.col("n"), needle)).collect()]
    assert hits("belso") == ["North Belsolora"]
    assert hits("e_hay") == ["Ethay"]
    assert hits("n%a") == ["North Belsolora"]
    assert hits("a\\b") == ["a\\b"]
