"""Reading the raw CSV exports.

CSV files here are written by the test from the bundled tables, or made up
for the test; none is a real export.
"""

from __future__ import annotations

import csv
import os

import pandas as pd
import pytest
from callboard.operators.dialer import row_total
from callboard.plans import jobs
from callboard.sources import csv_records


def test_missing_csv_feed_is_named(spark):
    with pytest.raises(FileNotFoundError, match="agent_states"):
        jobs.agent_scorecard_from_csv(spark, {"call_log": "x", "dial_counts": "y", "contact_counts": "z",
                                              "timecard_lines": "t"})


def test_report_reads_a_large_call_log_in_splits(spark, tmp_path, monkeypatch):
    # A made-up agent whose call notes hold line breaks; every second call is a set.
    calls = [(n, "2024-03-12 09:00:00", "alee", "$5.00" if n % 2 else "$0.00", 'asked\n"when", then\n' * (n % 9)) for n in range(1000)]
    exports = {
        "call_log": [("lead_id", "Date/Time", "BCI Caller", "WT/SA Bonus", "Notes"), *calls],
        "dial_counts": [("AGENT", "AGENT FIRST NAME", "AGENT LAST NAME", "Busy / CALLS count"), ("alee@x.example", "Ann", "Lee", 2000)],
        "contact_counts": [("AGENT", "Appointment Set / CALLS count"), ("alee@x.example", 1000)],
        "agent_states": [("AGENT", "DATE", "On Call / AGENT STATE TIME", "Ready / AGENT STATE TIME"),
                         ("alee@x.example", "2024/03/12", "3:30:00", "0:30:00")],
        "timecard_lines": [("ID: 1", "Lee, Ann", "", "", "", ""), ("", "8.00", "0.00", "0.00", "8.00", "0.00")]}
    paths = {feed: str(tmp_path / f"{feed}.csv") for feed in exports}
    for feed, rows in exports.items():
        with open(paths[feed], "w", newline="") as out:
            csv.writer(out).writerows(rows)
    monkeypatch.setattr(csv_records, "SPLIT_BYTES", 10_000)
    splits = os.path.getsize(paths["call_log"]) // 10_000
    assert splits > 5
    assert jobs.csv_scorecard_feeds(spark, paths).call_log.rdd.getNumPartitions() >= splits
    published = jobs.publish_report_from_exports(spark, paths, "2024-03-11", "2024-03-24", str(tmp_path / "out"))
    row = spark.read.parquet(published).select("display_name", "dials", "contacts", "sets", "calling_hours", "paid_hours").collect()
    assert [tuple(r) for r in row] == [("Ann L", 2000.0, 1000.0, 500, 4.0, 8.0)]
