"""Timecard block extraction on printed lines built here.

The names and hours below are made up for the test.
"""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException

from callboard.operators import timecard
from callboard.plans import payroll

SCHEMA = "source_file string, line_no long, c0 string, c1 string, c2 string, c3 string, c4 string, c5 string"
TITLES = ("Pay Type", "Reg", "OT1", "OT2", "Ttl Paid", "Ttl Unpd")


def block(emp_id, name, paid, excused=None, lunch="0.50", totals=1):
    lines = [(f"ID: {emp_id}", name, None, None, None, None), TITLES,
             ("Work", "8.00", "0.00", "0.00", f"{paid - (excused or 0):.2f}", "0.00")]
    if excused is not None:
        lines.append(("UNPAID/EXCUSED", "0.00", "0.00", "0.00", f"{excused:.2f}", "0.00"))
    lines.append(("Lunch", "0.00", "0.00", "0.00", "0.00", lunch))
    lines += [(None, None, None, None, f"{paid:.2f}", lunch)] * totals
    lines.append((None, None, None, None, None, None))
    return lines


def numbered(source, blocks):
    out, n = [], 0
    for b in blocks:
        for cells in b:
            n += 1
            out.append((source, n, *cells))
    return out


def test_blocks_with_nicknames_and_odd_names(spark):
    rows = numbered("﻿a.csv", [block(1, "Lee, ann", 40.0), block(2, "Smith Jr., BOB", 38.5, excused=2.0),
                                     block(3, "Diaz,Eva", 10.0), block(4, "Cher", 5.0)])
    lines = spark.createDataFrame(rows, SCHEMA)
    nick = spark.createDataFrame([("Bob", "Robert"), ("Never", "Used")], "alias string, canonical string")
    got = {r.employee_id: r for r in timecard.blocks(lines, nick).collect()}
    assert got["1"].display_name == "Ann L" and got["1"].paid_hours == 40.0
    assert got["2"].first_name == "Robert" and got["2"].display_name == "Robert S" and got["2"].paid_hours == 38.5
    assert got["3"].display_name == "Va D"
    assert got["4"].display_name is None and got["4"].paid_hours == 5.0
    assert sorted(r.block_no for r in got.values()) == [1, 2, 3, 4]


def test_block_numbers_carry_across_buckets(spark):
    rnd = random.Random(7)
    blocks = [block(i, f"Name{i}, First{i}", float(rnd.randint(1, 80)), excused=rnd.choice([None, 1.0]))
              for i in range(1, 40)]
    rows = numbered("f1", blocks) + numbered("f2", blocks[:5])
    lines = spark.createDataFrame(rows, SCHEMA)
    expected = {}
    for src, n_blocks in (("f1", 39), ("f2", 5)):
        for i in range(1, n_blocks + 1):
            expected[(src, i)] = (str(i), float([t for t in blocks[i - 1] if t[0] is None and t[4]][0][4]))
    for bucket_lines in (3, 7, 64, 1 << 16):
        got = {(r.source_file, r.block_no): (r.employee_id, r.paid_hours)
               for r in timecard.blocks(lines, bucket_lines=bucket_lines).collect()}
        assert got == expected, bucket_lines


def test_lines_before_the_first_marker_belong_to_no_block(spark):
    rows = [("f", 1, "stray", "x", None, None, "9.00", None)] + numbered("f", [block(5, "A, Bo", 8.0)])[0:]
    rows = [rows[0]] + [(s, n + 1, *c) for s, n, *c in rows[1:]]
    got = timecard.blocks(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.employee_id, r.paid_hours) for r in got] == [("5", 8.0)]


@pytest.mark.parametrize("totals", [0, 2])
def test_a_block_without_exactly_one_total_fails(spark, totals):
    lines = spark.createDataFrame(numbered("f", [block(1, "A, Bo", 8.0, totals=totals)]), SCHEMA)
    with pytest.raises(PySparkException, match="totals lines"):
        timecard.blocks(lines).collect()
    problems = {r.problem for r in payroll.block_problems(lines).collect()}
    assert problems == {"no_totals" if totals == 0 else "many_totals"}


def test_block_check_finds_mismatch_and_missing_comma(spark):
    bad = block(2, "Cher", 8.0)
    bad[2] = ("Work", "8.00", "0.00", "0.00", "7.00", "0.00")
    lines = spark.createDataFrame(numbered("f", [block(1, "A, Bo", 8.0), bad]), SCHEMA)
    got = sorted((r.block_no, r.problem) for r in payroll.block_problems(lines).collect())
    assert got == [(2, "no_comma"), (2, "total_mismatch")]


def test_pay_breakdown_sums_per_pay_type(spark):
    lines = spark.createDataFrame(numbered("f", [block(1, "A, Bo", 8.0, excused=1.0)]), SCHEMA)
    got = {r.pay_type: (r.paid, r.unpaid) for r in payroll.pay_breakdown(lines).collect()}
    assert got == {"Work": (7.0, 0.0), "UNPAID/EXCUSED": (1.0, 0.0), "Lunch": (0.0, 0.5)}
