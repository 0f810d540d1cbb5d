"""Streaming jobs over files that arrive in a folder, checked against batch results.

The call rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
import time
from collections import Counter

from compare import assert_same_rows, rows_of_spark
from pyspark.sql import functions as F

from callboard.functions.params import Period
from callboard.plans import jobs
from callboard.sources import sinks
from callboard.sources.feeds import SCORECARD_FEEDS, load_feeds
from callboard.streaming import jobs as ST

SCHEMA = ("lead_id long, called_at timestamp_ntz, caller string, bonus string, campaign string, "
          "dealer string, notes string, logged_at timestamp_ntz")
PERIOD = Period.of("2024-03-11", "2024-03-24")


def call_rows(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = dt.datetime(2024, 3, 9) + dt.timedelta(minutes=rnd.randint(0, 25000))
        rows.append((i, rnd.choice([t, None]), rnd.choice(["Ann", "ann", "old_bob", "bob", None]),
                     rnd.choice(["$0.00", "$5.00", None]), "c", "d", "", t))
    return rows


def brute_daily_sets(rows, aliases):
    out = Counter()
    for _, called, caller, bonus, *_rest in rows:
        if called is None or caller is None or bonus == "$0.00":
            continue
        if not (PERIOD.start_ts <= called < PERIOD.end_exclusive):
            continue
        key = caller.lower()
        out[(called.date(), aliases.get(key, key))] += 1
    return dict(out)


def add_file(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_agent_sets_survive_a_restart_exactly_once(spark):
    root = sinks.fresh_run_path(spark, "test_stream_sets")
    inbox = f"{root}/inbox"
    aliases = {"old_bob": "bob"}
    alias_df = spark.createDataFrame(list(aliases.items()), "alias string, canonical string")
    rows = call_rows(600, 11)
    schema = spark.createDataFrame([], SCHEMA).schema
    seen = []
    for part in (rows[:200], rows[200:400]):
        add_file(spark, inbox, part)
        seen += part
    q, table = ST.run_agent_sets(spark, ST.folder_stream(spark, inbox, schema, max_files=1), alias_df, root, PERIOD)
    q.awaitTermination()
    first = {(r.call_date, r.login): r.sets for r in table.read().collect()}
    assert first == brute_daily_sets(seen, aliases)

    # A restart on the same checkpoint reads only the file added since.
    add_file(spark, inbox, rows[400:])
    q, table = ST.run_agent_sets(spark, ST.folder_stream(spark, inbox, schema), alias_df, root, PERIOD)
    q.awaitTermination()
    got = {(r.call_date, r.login): r.sets for r in table.read().collect()}
    assert got == brute_daily_sets(rows, aliases)


def test_ingest_keeps_each_distinct_row_once(spark):
    root = sinks.fresh_run_path(spark, "test_stream_ingest")
    inbox = f"{root}/inbox"
    rows = call_rows(120, 12)
    add_file(spark, inbox, rows[:80] + rows[:10])
    add_file(spark, inbox, rows[40:])
    schema = spark.createDataFrame([], SCHEMA).schema
    q, log, out_schema = ST.run_call_log_ingest(spark, ST.folder_stream(spark, inbox, schema, max_files=1), root)
    q.awaitTermination()
    got = sorted(map(tuple, ST.ingested_rows(log, out_schema).collect()))
    assert got == sorted(set(rows))


def test_watermark_drops_rows_after_their_hour_closed(spark):
    root = sinks.fresh_run_path(spark, "test_stream_watermark")
    inbox = f"{root}/inbox"
    day = dt.datetime(2024, 3, 12)

    def at(h, m, i):
        t = day + dt.timedelta(hours=h, minutes=m)
        return (i, t, "Ann", "$5.00", "c", "d", "", t)

    # One file per micro-batch, read in the order written (by modification time).
    for rows in ([at(10, 0, 1), at(10, 30, 2), at(14, 0, 3)], [at(14, 10, 4)], [at(10, 15, 5), at(14, 20, 6)],
                 [at(20, 0, 7)]):
        add_file(spark, inbox, rows)
        time.sleep(1.1)
    schema = spark.createDataFrame([], SCHEMA).schema
    agg = ST.late_sets_watermark_stream(ST.folder_stream(spark, inbox, schema, max_files=1), "2 hours")
    log = sinks.BatchLog(spark, f"{root}/table")
    q = ST._run(agg, True, f"{root}/checkpoint", lambda b, i: log.write(b, i), "append")
    q.awaitTermination()
    got = {(r.hour_start.hour, r.key): r.sets for r in log.read(agg.schema).collect()}
    # The 10:00 hour closed in the second batch (watermark 12:00); the 10:15 row of the third is dropped.
    assert got[(10, "ann")] == 2
    assert got[(14, "ann")] == 3
    assert (20, "ann") not in got


def test_scorecard_survives_a_timecard_cut_inside_a_block(spark, tiny, tmp_path):
    found = load_feeds(spark, tiny, SCORECARD_FEEDS, optional=("login_aliases", "nickname_map"))
    schemas = {n: found[n].schema for n in SCORECARD_FEEDS}
    cut = F.col("line_no") <= 10  # inside the second block of each file

    def deliver(first: bool) -> None:
        for n in SCORECARD_FEEDS:
            part = cut if n == "timecard_lines" else F.pmod(F.xxhash64(*found[n].columns[:1]), F.lit(2)) == 0
            found[n].where(part if first else ~part).coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / n))

    def catch_up() -> ST.StreamingScorecard:
        card = ST.StreamingScorecard(spark, str(tmp_path / "state"), found["login_aliases"], found["nickname_map"], schemas)
        ST._wait(card.start({n: ST.folder_stream(spark, str(tmp_path / "in" / n), schemas[n]) for n in SCORECARD_FEEDS}))
        return card

    deliver(True)
    assert catch_up().pending.read().count() > 0
    deliver(False)
    card = catch_up()
    card.publish()
    assert card.pending.read().count() == 0
    assert_same_rows(rows_of_spark(card.published.read()), rows_of_spark(jobs.agent_scorecard(spark, tiny)))


def test_a_batch_log_reads_back_chosen_days(spark):
    log = sinks.BatchLog(spark, sinks.fresh_run_path(spark, "test_log"), partition_by=("day",))
    schema = spark.createDataFrame([], "n long, day date").schema
    days = [dt.date(2024, 3, 4), dt.date(2024, 3, 5), None]
    for batch in range(2):
        assert log.write(spark.createDataFrame([(batch * 10 + i, d) for i, d in enumerate(days)], schema), batch)
    assert not log.write(spark.createDataFrame([(99, None)], schema), 1)
    log.write(spark.createDataFrame([], schema), 2)

    def numbers(values=None):
        return sorted(r.n for r in log.read(schema, values).collect())

    assert numbers() == [0, 1, 2, 10, 11, 12]
    assert numbers([days[1]]) == [1, 11]
    assert numbers([None]) == [2, 12]
    assert numbers([dt.date(2020, 1, 1)]) == numbers([]) == []
