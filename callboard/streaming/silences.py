"""Active agents who stop logging calls, noticed while the calls stream in.

Every batch is kept as a summary: per caller and day the last few calls and the first. That is
enough to find every silence and whether the agent was active before it, however late a call
arrives; a late call that fills a silence withdraws it with the next publication. A silence is
reported while it lasts, since the calls of other agents move the clock on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callboard.functions import columns as C
from callboard.functions.params import DATA_SPAN, Period
from callboard.operators import calls
from callboard.sources import sinks
from callboard.sources.feeds import LOOKUPS, load_feeds, lookup_or_empty
from callboard.streaming.jobs import feed_stream

SUMMARY = "key string, called_at timestamp_ntz, calls long"
HOUR_MICROS = 3_600_000_000


def summary(batch: DataFrame, span: Period, least_calls: int) -> DataFrame:
    """The last ``least_calls`` different call times of each caller and day, and the first, with their calls."""
    times = calls.filter_period(batch.select("called_at", "caller"), span).where("caller is not null").groupBy(
        C.caller_key("caller").alias("key"), "called_at").agg(F.count("*").alias("calls"))
    day = Window.partitionBy("key", F.to_date("called_at"))
    ranked = times.withColumn("back", F.row_number().over(day.orderBy(F.desc("called_at")))).withColumn("first", F.min("called_at").over(day))
    return ranked.where((F.col("back") <= least_calls) | (F.col("called_at") == F.col("first"))).select("key", "called_at", "calls")


class SilenceWatch:
    """Keeps the table of silences up to date: ``login``, ``silent_since``, ``resumed_at`` (null while it lasts).

    A silence is a pause of over ``silent_hours`` after a call that ends ``active_days`` with at least
    ``least_calls`` calls. Progress is kept in a checkpoint, and a batch that is processed again after a
    failure changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, aliases: DataFrame, span: Period = DATA_SPAN,
                 silent_hours: int = 72, active_days: int = 7, least_calls: int = 10):
        self.spark, self.root, self.aliases, self.span = spark, root.rstrip("/"), aliases, span
        self.silent, self.active, self.least_calls = silent_hours * HOUR_MICROS, active_days * 24 * HOUR_MICROS, least_calls
        self.summaries = sinks.BatchLog(spark, f"{self.root}/summaries")
        self.published = sinks.VersionedTable(spark, f"{self.root}/published")

    def silences(self, complete: bool = False) -> DataFrame:
        """The silences so far, up to the latest call of any agent; up to the end of the span if ``complete``."""
        schema = self.spark.createDataFrame([], SUMMARY).schema
        known = self.summaries.read(schema)
        latest = F.lit(known.agg(F.max("called_at").cast("string")).first()[0]).cast("timestamp_ntz")
        now = C.clock_time(self.span.end_exclusive) if complete else latest
        at = F.timestamp_diff("MICROSECOND", C.clock_time(self.span.start_ts), F.col("called_at"))
        times = calls.map_aliases(known, self.aliases).groupBy("login", "called_at").agg(F.sum("calls").alias("calls"))
        in_order = Window.partitionBy("login").orderBy("at")
        found = times.withColumn("at", at).select(
            "login", F.col("called_at").alias("silent_since"), F.lead("called_at").over(in_order).alias("resumed_at"),
            F.sum("calls").over(in_order.rangeBetween(-self.active, 0)).alias("recent"))
        pause = F.timestamp_diff("MICROSECOND", F.col("silent_since"), F.coalesce("resumed_at", now))
        return found.where((pause > self.silent) & (F.col("recent") >= self.least_calls)).select("login", "silent_since", "resumed_at")

    def publish(self, complete: bool = False) -> int:
        return self.published.commit(self.silences(complete))

    def _take(self) -> Callable[[DataFrame, int], None]:
        def take(batch: DataFrame, batch_id: int) -> None:
            self.summaries.write(summary(batch, self.span, self.least_calls), batch_id)
            self.publish()
        return take

    def start(self, stream: DataFrame, once: bool = True) -> StreamingQuery:
        """Watch a call-log stream; with ``once``, what has arrived so far."""
        writer = stream.select("called_at", "caller").writeStream.option("checkpointLocation", f"{self.root}/checkpoint")
        trigger = {"availableNow": True} if once else {"processingTime": "30 seconds"}
        return writer.foreachBatch(self._take()).trigger(**trigger).start()


def streaming_silent_agents_job(spark: SparkSession, folder: str, span: Period = DATA_SPAN, root: str | None = None) -> DataFrame:
    """All silences of the span, once the whole call log has streamed in."""
    found = load_feeds(spark, folder, ["call_log"], optional=LOOKUPS)
    root = root or sinks.fresh_run_path(spark, "streaming_silent_agents")
    watch = SilenceWatch(spark, root, lookup_or_empty(spark, found, "login_aliases"), span)
    watch.start(feed_stream(spark, folder, "call_log", found["call_log"].schema)).awaitTermination()
    watch.publish(complete=True)
    return watch.published.read()
