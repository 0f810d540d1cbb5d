"""Structured Streaming versions of the report jobs.

Feeds arrive as files in a folder. Each job keeps its progress in a
checkpoint folder, so after a stop and restart every file is processed
exactly once, and publishes its result through ``foreachBatch`` into a
table that a replayed batch cannot double:

* running counts and sums are streaming aggregations in update mode; each
  batch's updated keys replace their rows in a bucketed table, which is
  idempotent because the updated rows carry full totals;
* ingestion appends each batch's new rows to a replay-safe batch log;
* the streaming scorecard keeps running set counts per caller key from the
  call-log stream, lands the four per-agent feeds in such logs, and
  republishes the complete scorecard after each batch; the call log itself
  is never stored or re-read, so a republish costs the per-agent tables only.

Lookups (login aliases, nicknames) are static tables joined to the stream.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from callboard.functions import columns as C
from callboard.functions.params import CALLING_STATES, REPORT_PERIOD, Period
from callboard.operators import calls, states, timecard
from callboard.plans import scorecard as S
from callboard.plans.call_log_jobs import CALL_LOG_COLUMNS
from callboard.sources import sinks
from callboard.sources.feeds import LOOKUPS, SCORECARD_FEEDS, feed_path, load_feeds, lookup_or_empty


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = sinks._hadoop_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def feed_stream(spark: SparkSession, folder: str, name: str, schema: StructType | None = None,
                max_files: int | None = None) -> DataFrame:
    """Stream one feed of a folder: ``<name>.parquet`` as a folder of arriving files, or a single file."""
    path = feed_path(folder, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def folder_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in a folder."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _merge_by_key(table: sinks.BucketedTable) -> Callable:
    """Replace the rows of a batch's keys; only the buckets that hold these keys are rewritten."""
    def replace_keys(current: DataFrame, updates: DataFrame) -> DataFrame:
        same = [current[k].eqNullSafe(updates[k]) for k in table.keys]
        return current.join(updates.select(*table.keys), same, "left_anti").unionByName(updates)

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(*table.schema.fieldNames()).persist()  # read several times
        table.merge(updates, replace_keys)
        updates.unpersist()
    return merge


def _run(query_builder, trigger_once: bool, checkpoint: str, batch_fn, mode: str):
    w = query_builder.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    w = w.trigger(availableNow=True) if trigger_once else w.trigger(processingTime="30 seconds")
    return w.start()


# Daily sets per agent.

DAY_KEY_SETS_SCHEMA = StructType([StructField("call_date", DateType()), StructField("key", StringType()),
                                  StructField("sets", LongType())])


def agent_sets_stream(stream: DataFrame, period: Period) -> DataFrame:
    """Running set counts per call day and lower-cased caller key over a call-log stream."""
    rows = calls.period_set_rows(stream.select("called_at", "caller", "bonus"), period)
    return calls.count_by_key(rows.withColumn("call_date", F.to_date("called_at")), ("call_date",))


def sets_by_login(per_key: DataFrame, aliases: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Set counts per caller key, added up per current login.

    Aliases are looked up for the counts, not for the calls, so a busy caller
    costs the join one row, and a later change of the aliases takes effect.
    """
    return calls.map_aliases(per_key, aliases).groupBy(*by, "login").agg(F.sum("sets").alias("sets"))


def run_agent_sets(spark: SparkSession, stream: DataFrame, aliases: DataFrame, root: str,
                   period: Period = REPORT_PERIOD, once: bool = True):
    """Start the stream; returns it and its table of sets per call day and login."""
    per_key = sinks.BucketedTable(spark, f"{root}/keys", ["call_date", "key"], DAY_KEY_SETS_SCHEMA)
    table = sinks.VersionedTable(spark, f"{root}/table")

    def publish() -> None:
        table.commit(sets_by_login(per_key.read(), aliases, ("call_date",)))

    q = _run(agent_sets_stream(stream, period), once, f"{root}/checkpoint",
             _then(_merge_by_key(per_key), publish), "update")
    return q, table


# Calling hours per email.

HOURS_SCHEMA = StructType([StructField("email", StringType())] + [
    StructField(f"{st}_{p}", LongType()) for st in CALLING_STATES for p in ("h", "m", "s")])


def state_sums_stream(stream: DataFrame) -> DataFrame:
    rows = stream.where(F.col("email").isNotNull())
    aggs = [F.coalesce(F.sum(C.hms_part(st, i)), F.lit(0).cast("long")).alias(f"{st}_{p}")
            for st in CALLING_STATES for i, p in enumerate(("h", "m", "s"))]
    return rows.groupBy("email").agg(*aggs)


def hours_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select(C.email_login("email").alias("login"), states.calling_hours_col().alias("calling_hours"))


def run_state_hours(spark: SparkSession, stream: DataFrame, root: str, once: bool = True):
    table = sinks.BucketedTable(spark, f"{root}/table", ["email"], HOURS_SCHEMA)
    q = _run(state_sums_stream(stream), once, f"{root}/checkpoint", _merge_by_key(table), "update")
    return q, table


# Deduplicating ingest.

def _new_distinct_rows(log: sinks.BatchLog, schema: StructType) -> Callable:
    cols = list(schema.fieldNames())
    stored = StructType(schema.fields + [StructField("_h", LongType()), StructField("log_day", DateType())])

    def ingest(batch: DataFrame, batch_id: int) -> None:
        fresh = (batch.select(*cols).distinct().withColumn("_h", F.xxhash64(*cols))
                 .withColumn("log_day", F.to_date("logged_at")).persist())
        # Equal rows share their log day, so only the days of this batch are read
        # back from the log (the folders of other days aren't even listed); the
        # list holds one date per day the batch touches.
        seen = log.read(stored, [r[0] for r in fresh.select("log_day").distinct().collect()])
        # Equal rows have equal hashes: join on the hash, then compare every column.
        cond = [fresh["_h"] == seen["_h"]] + [fresh[c].eqNullSafe(seen[c]) for c in cols]
        log.write(fresh.join(seen, cond, "left_anti"), batch_id)
        fresh.unpersist()
    return ingest


def ingested_rows(log: sinks.BatchLog, schema: StructType) -> DataFrame:
    """The rows an ingest has kept so far, with the call-log columns only."""
    stored = StructType(schema.fields + [StructField("_h", LongType()), StructField("log_day", DateType())])
    return log.read(stored).drop("_h", "log_day")


def run_call_log_ingest(spark: SparkSession, stream: DataFrame, root: str, once: bool = True):
    schema = stream.select(*CALL_LOG_COLUMNS).schema
    log = sinks.BatchLog(spark, f"{root}/table", partition_by=("log_day",))
    q = _run(stream.select(*CALL_LOG_COLUMNS), once, f"{root}/checkpoint", _new_distinct_rows(log, schema), "append")
    return q, log, schema


# The streaming scorecard.

# The per-agent feeds, small beside the call log, kept whole as they arrive.
AGENT_FEEDS = tuple(n for n in SCORECARD_FEEDS if n != "call_log")

def _land(log: sinks.BatchLog, after: Callable[[], None]) -> Callable:
    def land(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        after()
    return land


KEY_SETS_SCHEMA = StructType([StructField("key", StringType()), StructField("sets", LongType())])


def key_sets_stream(stream: DataFrame, period: Period) -> DataFrame:
    """Running set counts of the period per lower-cased caller key over a call-log stream."""
    return calls.count_by_key(calls.period_set_rows(stream.select("called_at", "caller", "bonus"), period))


def _then(first: Callable, after: Callable[[], None]) -> Callable:
    def both(batch: DataFrame, batch_id: int) -> None:
        first(batch, batch_id)
        after()
    return both


class StreamingScorecard:
    """Counts sets from the call-log stream, lands the other feeds, and republishes the scorecard."""

    def __init__(self, spark: SparkSession, root: str, aliases: DataFrame, nicknames: DataFrame,
                 schemas: dict[str, StructType], period: Period = REPORT_PERIOD):
        self.spark, self.root, self.period = spark, root.rstrip("/"), period
        self.aliases, self.nicknames, self.schemas = aliases, nicknames, schemas
        self.logs = {n: sinks.BatchLog(spark, f"{self.root}/landed/{n}") for n in AGENT_FEEDS}
        self.key_sets = sinks.BucketedTable(spark, f"{self.root}/key_sets", ["key"], KEY_SETS_SCHEMA)
        self.published = sinks.VersionedTable(spark, f"{self.root}/published")
        self.pending = sinks.VersionedTable(spark, f"{self.root}/pending_blocks")
        # The feeds' streams run side by side; one publication at a time.
        self._lock = threading.Lock()

    def scorecard(self, complete: bool = False) -> DataFrame:
        """The scorecard of what has arrived; with ``complete``, a block without one totals line stops it."""
        landed = {n: self.logs[n].read(self.schemas[n]) for n in AGENT_FEEDS}
        sets = calls.map_aliases(self.key_sets.read(), self.aliases).select("login", "sets")
        no_calls = self.spark.createDataFrame([], self.schemas["call_log"])
        feeds = S.Feeds(call_log=no_calls, login_aliases=self.aliases, nickname_map=self.nicknames, **landed)
        # While files arrive, one may be cut inside a block, whose other lines are still to come.
        whole = timecard.blocks(feeds.timecard_lines, self.nicknames, check_totals=complete).where(
            F.lit(complete) | (F.col("totals_lines") == 1))
        return S.agent_scorecard(feeds, self.period, sets=sets, paid=whole.select("display_name", "paid_hours"), ordered=False)

    def pending_blocks(self) -> DataFrame:
        """Timecard blocks without exactly one totals line so far; the scorecard leaves them out."""
        lines = self.logs["timecard_lines"].read(self.schemas["timecard_lines"])
        return timecard.blocks(lines, self.nicknames, check_totals=False).where("totals_lines <> 1")

    def publish(self, complete: bool = False) -> int:
        """Publish the scorecard; ``complete`` says that no more rows will arrive."""
        with self._lock:
            self.pending.commit(self.pending_blocks())
            return self.published.commit(self.scorecard(complete))

    def start(self, streams: dict[str, DataFrame], once: bool = True) -> list:
        queries = [_run(key_sets_stream(streams["call_log"], self.period), once, f"{self.root}/checkpoint/call_log",
                        _then(_merge_by_key(self.key_sets), self.publish), "update")]
        for n in AGENT_FEEDS:
            queries.append(_run(streams[n], once, f"{self.root}/checkpoint/{n}",
                                _land(self.logs[n], self.publish), "append"))
        return queries


# Jobs over a folder of feeds.

def _wait(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def streaming_agent_sets_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD,
                             root: str | None = None) -> DataFrame:
    found = load_feeds(spark, folder, ["call_log"], optional=LOOKUPS)
    root = root or sinks.fresh_run_path(spark, "streaming_agent_sets")
    q, table = run_agent_sets(spark, feed_stream(spark, folder, "call_log", found["call_log"].schema),
                              lookup_or_empty(spark, found, "login_aliases"), root, period)
    _wait([q])
    return table.read() if table.latest() is not None else spark.createDataFrame([], "call_date date, login string, sets long")


def streaming_state_hours_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    found = load_feeds(spark, folder, ["agent_states"])
    root = root or sinks.fresh_run_path(spark, "streaming_state_hours")
    q, table = run_state_hours(spark, feed_stream(spark, folder, "agent_states", found["agent_states"].schema), root)
    _wait([q])
    return hours_from_sums(table.read())


def streaming_call_log_ingest_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    found = load_feeds(spark, folder, ["call_log"])
    root = root or sinks.fresh_run_path(spark, "streaming_call_log_ingest")
    q, log, schema = run_call_log_ingest(spark, feed_stream(spark, folder, "call_log", found["call_log"].schema), root)
    _wait([q])
    return ingested_rows(log, schema)


def streaming_scorecard_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD,
                            root: str | None = None) -> DataFrame:
    found = load_feeds(spark, folder, SCORECARD_FEEDS, optional=LOOKUPS)
    root = root or sinks.fresh_run_path(spark, "streaming_scorecard")
    schemas = {n: found[n].schema for n in SCORECARD_FEEDS}
    card = StreamingScorecard(spark, root, lookup_or_empty(spark, found, "login_aliases"),
                              lookup_or_empty(spark, found, "nickname_map"), schemas, period)
    streams = {n: feed_stream(spark, folder, n, schemas[n]) for n in SCORECARD_FEEDS}
    _wait(card.start(streams))
    card.publish(complete=True)
    return card.published.read().orderBy(F.desc_nulls_last("sets"), F.asc_nulls_last("display_name"))


def late_sets_watermark_stream(stream: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Sets per caller key and call hour; an hour closes once the watermark passes it plus ``lateness``.

    A row is dropped when an earlier micro-batch already moved the watermark
    past its hour's end: Spark checks late rows against the watermark of the
    previous batch, and emits an hour once the current watermark passes it.
    """
    rows = calls.filter_sets(stream.select("called_at", "caller", "bonus")).where(F.col("caller").isNotNull())
    rows = rows.withColumn("key", C.caller_key("caller")).withColumn("_t", F.col("called_at").cast("timestamp"))
    return (rows.withWatermark("_t", lateness)
            .groupBy(F.window("_t", "1 hour").alias("hour"), "key")
            .agg(F.count(F.lit(1)).alias("sets"))
            .select(F.col("hour.start").cast("timestamp_ntz").alias("hour_start"),
                    F.col("hour.end").cast("timestamp_ntz").alias("hour_end"), "key", "sets"))


def streaming_late_sets_watermark_job(spark: SparkSession, folder: str, lateness: str = "2 hours",
                                      root: str | None = None) -> DataFrame:
    found = load_feeds(spark, folder, ["call_log"], optional=LOOKUPS)
    root = root or sinks.fresh_run_path(spark, "streaming_late_sets_watermark")
    log = sinks.BatchLog(spark, f"{root}/table")
    stream = feed_stream(spark, folder, "call_log", found["call_log"].schema)
    agg = late_sets_watermark_stream(stream, lateness)
    q = _run(agg, True, f"{root}/checkpoint", lambda b, i: log.write(b, i), "append")
    _wait([q])
    per_key = log.read(StructType([StructField("hour_start", TimestampNTZType()), StructField("hour_end", TimestampNTZType()),
                                   StructField("key", StringType()), StructField("sets", LongType())]))
    return sets_by_login(per_key, lookup_or_empty(spark, found, "login_aliases"), ("hour_start", "hour_end"))
