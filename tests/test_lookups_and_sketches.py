"""Alias chains against a brute-force walk; approximate summaries against exact answers."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from callboard.functions.params import REPORT_PERIOD
from callboard.operators import calls
from callboard.plans import aliases as A
from callboard.plans import jobs, sketches


def brute_chains(pairs):
    links = dict(pairs)
    out = {}
    for a in links:
        at, steps, seen = links[a], 1, {a}
        while at in links and at not in seen:
            seen.add(at)
            at, steps = links[at], steps + 1
        out[a] = (None, None) if at in links else (at, steps)
    return out


def test_alias_chains_follow_links_and_mark_cycles(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("y", "x"), ("p", "q"), ("q", "r"),
             ("r", "s"), ("s", "t"), ("t", "u"), ("u", "p"), ("m", "n"), ("Up", "down")]
    pairs += [(f"l{i}", f"l{i + 1}") for i in range(40)]
    got = {r.alias: (r.final, r.steps) for r in A.resolve_chains(
        spark.createDataFrame(pairs, "alias string, canonical string")).collect()}
    assert got == brute_chains(pairs)


def test_alias_chains_on_bundled_lookup(spark, small):
    lookup = jobs.feeds(spark, small)["login_aliases"]
    pairs = [(r.alias, r.canonical) for r in lookup.collect()]
    got = {r.alias: (r.final, r.steps) for r in A.resolve_chains(lookup).collect()}
    assert got == brute_chains(pairs)


def test_distinct_callers_close_to_exact(spark, small):
    log = jobs.feeds(spark, small, "call_log")["call_log"]
    approx = {r.call_date: r.approx_callers for r in sketches.distinct_callers_by_day(log).collect()}
    exact = {r.d: r.n for r in log.where(F.col("called_at").isNotNull()).groupBy(
        F.to_date("called_at").alias("d")).agg(F.countDistinct(F.lower("caller")).alias("n")).collect()}
    assert set(approx) == set(exact)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= max(2, 0.05 * n), (d, approx[d], n)


def test_hours_quantiles_within_rank_error(spark, small):
    hours = jobs.agent_calling_hours(spark, small)
    values = np.sort(np.array([r.calling_hours for r in hours.collect()]))
    got = sketches.hours_quantiles(hours).collect()[0]
    for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        rank = np.searchsorted(values, got[name], side="right")
        assert abs(rank / len(values) - p) <= 2.0 / len(values) + 1e-3, (name, got[name])


def test_top_callers_are_exactly_the_heavy_keys(spark, small):
    log = jobs.feeds(spark, small, "call_log")["call_log"]
    got = {r.caller_key: r.approx_sets for r in sketches.top_callers(log, REPORT_PERIOD).collect()}
    per_key = {r.key: r.sets for r in calls.count_by_key(calls.period_set_rows(log, REPORT_PERIOD)).collect()}
    total = sum(per_key.values())
    assert got == {k: float(v) for k, v in per_key.items() if v >= total * 0.0075}
    assert got, "the bundled call log has a dominant caller"


def test_data_root_has_all_sizes(data_root):
    for sf in ("sf0.001", "sf0.01", "sf0.1"):
        assert os.path.isdir(os.path.join(data_root, sf))
