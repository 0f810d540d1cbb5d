"""Column helpers on small rows built here, odd values included."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from callboard.functions import columns as C
from callboard.functions.params import Period, parse_period_date


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_email_login_keeps_case_and_text_without_at(spark):
    got = one_col(spark, ["Ann.Lee@a.com", "bob@x@y", "nologin", None, "@only"], C.email_login)
    assert got == ["Ann.Lee", "bob", "nologin", None, ""]


def test_caller_key_lowercases_without_trimming(spark):
    assert one_col(spark, [" Ann ", "ÉLISE", None], C.caller_key) == [" ann ", "élise", None]


def test_is_set_only_exact_sentinel_is_not_a_set(spark):
    bonuses = ["$0.00", "$0", "0", " $0.00", "$5.00", "N/A", "", None]
    assert one_col(spark, bonuses, C.is_set) == [False, True, True, True, True, True, True, True]


def test_round2_is_half_even_on_binary_doubles(spark):
    got = one_col(spark, [0.125, 0.135, 2.675, 1.005, -0.125, None], C.round2, "double")
    assert got == [0.12, 0.14, 2.68, 1.0, -0.12, None]


def test_ratio_gives_null_for_zero_or_null(spark):
    df = spark.createDataFrame([(1, 4), (3, 0), (None, 2), (2, None)], "a long, b long")
    assert [r[0] for r in df.select(C.ratio("a", "b")).collect()] == [0.25, None, None, None]


def test_hms_parts_and_bad_text(spark):
    df = spark.createDataFrame([("7:05:09",), ("123:0:00",), (None,)], "v string")
    rows = df.select(*[C.hms_part("v", i) for i in range(3)]).collect()
    assert [tuple(r) for r in rows] == [(7, 5, 9), (123, 0, 0), (None, None, None)]
    bad = spark.createDataFrame([("7:5O:00",)], "v string")
    with pytest.raises(PySparkException, match="malformed duration"):
        bad.select(C.hms_part("v", 0)).collect()
    lax = one_col(spark, ["-", "--:--:--", "00:00", "7:5O:00", "1:02:03"], lambda c: C.hms_part(c, 1, strict=False))
    assert lax == [None, None, None, None, 2]


def test_tier_rounding_is_by_hundredths(spark):
    hours = [3.0, 3.14, 3.15, 3.39, 3.4, 3.64, 3.65, 3.89, 3.9, 3.99, 0.0]
    got = one_col(spark, hours, C.tier_round_hours, "double")
    assert got == [3.0, 3.0, 3.25, 3.25, 3.5, 3.5, 3.75, 3.75, 4.0, 4.0, 0.0]


def test_payroll_names(spark):
    names = ["Lee, ann", "Lee,Ann", "Smith Jr., MARY ANN", "NoComma", None, "O'Neil, Bob, x"]
    assert one_col(spark, names, C.payroll_first_name) == ["Ann", "Nn", "Mary ann", None, None, "Bob"]
    assert one_col(spark, names, C.payroll_initial) == ["L", "L", "S", "N", None, "O"]


def test_display_name_null_when_either_part_missing(spark):
    df = spark.createDataFrame([("Ann", "Lee"), ("Bo", None), (None, "X"), ("Cy", "van Dam")], "f string, l string")
    assert [r[0] for r in df.select(C.display_name("f", "l")).collect()] == ["Ann L", None, None, "Cy v"]


def test_finite_number(spark):
    got = one_col(spark, ["8.00", " 8.5 ", "NaN", "inf", "-", None, "1e2", "8d", "5f", "0x1p3", "-.5", "1e999", ""],
                  C.finite_number)
    assert got == [8.0, 8.5, None, None, None, None, 100.0, None, None, None, -0.5, None, None]


def test_percent_text(spark):
    got = one_col(spark, [12.346, 50.0, 1e8, None, 0.005], C.percent_text, "double")
    assert got == ["12.35%", "50.0%", "100000000.0%", None, "0.0%"]


def test_period_bounds():
    p = Period.of("2024-03-11", "2024-03-24")
    assert p.label == "2024-03-11_2024-03-24" and len(p.days()) == 14
    for bad in ("2024-3-11", "2024-02-30", "11/03/2024", ""):
        with pytest.raises(ValueError):
            parse_period_date(bad)


def test_whole_text_must_be_a_duration_or_amount(spark):
    from callboard.plans.call_log_jobs import BONUS_PATTERN

    df = spark.createDataFrame([("7:00:00", "$5.00"), ("7:00:00\n", "$5.00\n")], "d string, b string")
    rows = df.select(C.hms_valid("d"), F.col("b").rlike(BONUS_PATTERN)).collect()
    assert [tuple(r) for r in rows] == [(True, True), (False, False)]
