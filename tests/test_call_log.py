"""Call-log hygiene and lead versions on rows built here, checked by brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from callboard.plans import call_log_jobs as L
from callboard.sources import sinks

SCHEMA = ("lead_id long, called_at timestamp_ntz, caller string, bonus string, campaign string, "
          "dealer string, notes string, logged_at timestamp_ntz")
T0 = dt.datetime(2024, 3, 4)


def random_rows(n, seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        called = rnd.choice([None, T0 + dt.timedelta(minutes=rnd.randint(0, 40000))])
        logged = (called or T0) + dt.timedelta(hours=rnd.choice([0, 1, 30, 200]))
        rows.append((rnd.randint(1, 40), called, rnd.choice(["ann", "Ann ", None, "bob", "x"]),
                     rnd.choice(["$0.00", "$5.00", None, "N/A", ""]), rnd.choice(["c1", None]),
                     rnd.choice(["d1", "d2", None]), rnd.choice(["", "note", None]), logged))
    rows += rows[:5]
    return rows


def brute_latest(rows):
    """Per lead, the row greatest in (logged_at, called_at, caller, bonus, campaign, dealer), nulls lowest."""
    def order_key(r):
        return tuple((v is not None, v if v is not None else "") for v in (r[7], r[1], r[2], r[3], r[4], r[5]))

    best = {}
    for r in rows:
        if r[0] not in best or order_key(r) > order_key(best[r[0]]):
            best[r[0]] = r
    return {lead: (r[1], r[2], r[3], r[4], r[5], r[7]) for lead, r in best.items()}


def test_latest_versions_match_brute_force(spark):
    rows = random_rows(400, 1)
    got = {r.lead_id: (r.called_at, r.caller, r.bonus, r.campaign, r.dealer, r.logged_at)
           for r in L.latest_versions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_latest(rows)


def test_duplicates_count_identical_rows(spark):
    rows = random_rows(100, 2)
    got = {(r.lead_id, r.called_at, r.caller, r.bonus, r.logged_at): r.copies
           for r in L.duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    counts = {}
    for r in rows:
        counts[r] = counts.get(r, 0) + 1
    want = {(r[0], r[1], r[2], r[3], r[7]): c for r, c in counts.items() if c > 1}
    assert got == want


def test_missing_tokens_become_null_only_when_whole(spark):
    rows = [(1, T0, "N/A", "NULL", "n/a x", "", "None", T0)]
    got = L.null_missing_tokens(spark.createDataFrame(rows, SCHEMA)).collect()[0]
    assert (got.caller, got.bonus, got.campaign, got.dealer, got.notes) == (None, None, "n/a x", None, None)


def test_lead_table_upsert_is_idempotent(spark):
    rows = random_rows(300, 3)
    df = spark.createDataFrame(rows, SCHEMA)
    cut = T0 + dt.timedelta(days=10)
    target = [r for r in rows if r[7] < cut]
    batch = [r for r in rows if r[7] >= cut]
    table = L.LeadTable(spark, sinks.fresh_run_path(spark, "lead_table_test"))
    table.create(spark.createDataFrame(target, SCHEMA))
    table.merge(spark.createDataFrame(batch, SCHEMA))
    once = sorted(map(tuple, table.read().collect()))
    table.merge(spark.createDataFrame(batch, SCHEMA))
    twice = sorted(map(tuple, table.read().collect()))
    want = brute_latest(rows)
    assert once == twice
    assert once == sorted((lead, *v) for lead, v in want.items())
    assert df.select("lead_id").distinct().count() == len(once)


def test_a_failed_merge_leaves_the_lead_table_as_it_was(spark):
    rows = spark.createDataFrame(random_rows(60, 4), SCHEMA)
    table = L.LeadTable(spark, sinks.fresh_run_path(spark, "lead_table_test"))
    table.create(rows)
    before = sorted(map(str, table.read().collect()))
    # A batch made to fail while it is written.
    broken = rows.withColumn("dealer", F.when(F.col("lead_id") > 0, F.raise_error(F.lit("unreadable"))).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        table.merge(broken)
    assert sorted(map(str, table.read().collect())) == before
    table.merge(rows)
    assert sorted(map(str, table.read().collect())) == before


def bucket_files(table):
    """The folder of each bucket of a lead table."""
    return {r.bucket: r.folder for r in table.table.index.read().collect()}


def test_a_merge_rewrites_only_the_buckets_of_its_leads(spark):
    root = sinks.fresh_run_path(spark, "lead_table_test")
    table = L.LeadTable(spark, root, buckets=8)
    rows = [(i, T0, "ann", "$0.00", "c", "d", "", T0) for i in [None, *range(200)]]
    table.create(spark.createDataFrame(rows, SCHEMA))
    before = bucket_files(table)
    assert len(before) == 8
    later = [(i, T0, "bob", "$5.00", "c", "d", "", T0 + dt.timedelta(days=1)) for i in (7, None)]
    # Opened anew, the table keeps its number of buckets.
    reopened = L.LeadTable(spark, root, buckets=3)
    reopened.merge(spark.createDataFrame(later, SCHEMA))
    after = bucket_files(table)
    assert 1 <= sum(after[b] != before[b] for b in before) <= 2
    got = {r.lead_id: r.caller for r in table.read().collect()}
    assert got == {i: "bob" if i in (7, None) else "ann" for i in [None, *range(200)]}
    # A batch without rows changes nothing.
    table.merge(spark.createDataFrame([], SCHEMA))
    assert bucket_files(table) == after


def test_an_empty_lead_table_takes_its_first_rows_by_merge(spark):
    table = L.LeadTable(spark, sinks.fresh_run_path(spark, "lead_table_test"))
    assert table.read().count() == 0
    table.create(spark.createDataFrame([], SCHEMA))
    assert table.read().count() == 0
    rows = random_rows(50, 5)
    table.merge(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(((k, *v) for k, v in brute_latest(rows).items()), key=str)
