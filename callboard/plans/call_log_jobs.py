"""Call-log hygiene: cleaning, validation, deduplication and lead versions.

These jobs read the call log whole. The wide free-text column (notes) is
read only where a job's result depends on it: cleaning, exact-duplicate
detection and deduplication compare or keep entire rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from callboard.functions import columns as C
from callboard.functions.params import DATA_SPAN, MISSING_TOKENS, REPORT_PERIOD, Period
from callboard.operators import calls, dialer
from callboard.plans import scorecard as S
from callboard.plans.jobs import feeds
from callboard.sources import sinks

CALL_LOG_COLUMNS = ("lead_id", "called_at", "caller", "bonus", "campaign", "dealer", "notes", "logged_at")
TEXT_COLUMNS = ("caller", "bonus", "campaign", "dealer", "notes")
# Columns that decide which version of a lead is the latest, in order.
VERSION_ORDER = ("logged_at", "called_at", "caller", "bonus", "campaign", "dealer")


def null_missing_tokens(df: DataFrame, cols=TEXT_COLUMNS, tokens=MISSING_TOKENS) -> DataFrame:
    """Cells equal in full to a missing-value token become null; other text is unchanged."""
    return df.withColumns({c: F.when(~F.col(c).isin(list(tokens)), F.col(c)) for c in cols})


def completed_sets(call_log: DataFrame) -> DataFrame:
    return calls.filter_sets(call_log.select("lead_id", "called_at", "caller", "bonus"))


def calls_in_period(call_log: DataFrame, period: Period) -> DataFrame:
    return calls.filter_period(call_log.select("lead_id", "called_at", "caller", "bonus", "logged_at"), period)


# A bonus amount: optional '-', optional '$', digits, optional '.' and two digits.
BONUS_PATTERN = r"^-?\$?[0-9]+(\.[0-9]{2})?\z"


def reject_reason(span: Period) -> Column:
    blank = F.col("caller").isNull() | F.col("caller").rlike(r"(?U)^\s*$")
    spaces = F.col("caller").rlike(r"(?U)^\s|\s$")
    outside = ~calls.in_period("called_at", span)
    return (F.when(F.col("called_at").isNull(), "no_called_at")
            .when(blank, "no_caller")
            .when(spaces, "caller_spaces")
            .when(outside, "outside_span")
            .when(F.col("bonus").isNull() | (F.col("bonus") == ""), "no_bonus")
            .when(~F.col("bonus").rlike(BONUS_PATTERN), "bad_bonus"))


def with_notes_digest(call_log: DataFrame) -> DataFrame:
    """The notes replaced by their SHA-256: rows can still be told apart without moving the long text."""
    return call_log.select(*CALL_LOG_COLUMNS).withColumn("notes", F.sha2("notes", 256))


def duplicates(call_log: DataFrame) -> DataFrame:
    g = with_notes_digest(call_log).groupBy(*CALL_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return g.select("lead_id", "called_at", "caller", "bonus", "logged_at", "copies")


def latest_versions(call_log: DataFrame, with_count: bool = True) -> DataFrame:
    """One row per lead_id: the version with the greatest (logged_at, called_at, caller, ...).

    ``max`` over a struct compares field by field with nulls lowest; strings
    compare in code-point order. Few leads have more than one version, so
    combining before the shuffle would only add a sort; rows are shuffled by
    lead first and sorted once.
    """
    order = F.struct(*VERSION_ORDER)
    aggs = [F.max(order).alias("_v")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    g = call_log.select("lead_id", *VERSION_ORDER).repartition("lead_id").groupBy("lead_id").agg(*aggs)
    cols = [F.col("lead_id")] + [F.col(f"_v.{c}").alias(c) for c in ("called_at", "caller", "bonus", "campaign",
                                                                      "dealer", "logged_at")]
    if with_count:
        cols.append(F.col("versions"))
    return g.select(*cols)


def merge_latest(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``target`` by lead_id; the latest version of each lead wins."""
    cols = ["lead_id", "called_at", "caller", "bonus", "campaign", "dealer", "logged_at"]
    return latest_versions(target.select(*cols).unionByName(batch.select(*cols)), with_count=False)


def late_logged(call_log: DataFrame, hours: float = 24.0) -> DataFrame:
    delay_us = F.timestamp_diff("MICROSECOND", F.col("called_at"), F.col("logged_at"))
    rows = call_log.select("lead_id", "caller", "called_at", "logged_at").where(
        F.col("called_at").isNotNull() & (delay_us > F.lit(int(hours * 3600 * 1_000_000))))
    return rows.withColumn("delay_hours", delay_us.cast("double") / F.lit(3600.0 * 1_000_000))


def late_sets(call_log: DataFrame, aliases: DataFrame, period: Period) -> DataFrame:
    rows = calls.period_set_rows(call_log.select("called_at", "caller", "bonus", "logged_at"), period)
    rows = rows.withColumn("_late", F.col("logged_at") >= C.clock_time(period.end_exclusive))
    per_key = rows.groupBy(C.caller_key("caller").alias("key")).agg(
        F.count(F.lit(1)).alias("a"), F.count(F.when(F.col("_late"), 1)).alias("l"))
    g = calls.map_aliases(per_key, aliases).groupBy("login").agg(
        F.sum("l").cast("long").alias("late_sets"), F.sum("a").cast("long").alias("all_sets"))
    return g.where(F.col("late_sets") > 0)


def overturned_sets(call_log: DataFrame, aliases: DataFrame, period: Period) -> DataFrame:
    """Sets per agent, and how many of them their lead's latest call, whoever made it, ended without.

    Sets are counted per lead and caller before the join, so a busy agent costs
    no task more than its leads.
    """
    lost = latest_versions(call_log, with_count=False).where(~C.is_set("bonus")).select("lead_id", F.lit(True).alias("lost"))
    sets = calls.count_by_key(calls.period_set_rows(call_log.select("lead_id", "called_at", "caller", "bonus"), period), ("lead_id",))
    per_key = sets.join(lost, "lead_id", "left").groupBy("key").agg(
        F.sum("sets").alias("s"), F.sum(F.when(F.col("lost"), F.col("sets")).otherwise(0)).alias("o"))
    g = calls.map_aliases(per_key, aliases).groupBy("login").agg(F.sum("s").alias("sets"), F.sum("o").alias("overturned"))
    return g.withColumn("overturned_pct", C.round2(C.ratio("overturned", "sets") * F.lit(100.0)))


def set_reconciliation(call_log: DataFrame, aliases: DataFrame, dial_counts: DataFrame, span: Period) -> DataFrame:
    """Sets per lower-cased login in the call log beside the appointments that the dialer recorded.

    ``span`` is the time the dialer export covers. Copies of an export row count once.
    """
    rows = calls.period_set_rows(call_log.select("called_at", "caller", "bonus"), span)
    logged = calls.sets_per_login_merged(rows, aliases).groupBy(F.lower("login").alias("login")).agg(F.sum("sets").alias("logged_sets"))
    recorded = (dial_counts.where(F.col("email").isNotNull()).distinct()
                .groupBy(F.lower(C.email_login("email")).alias("login"))
                .agg(F.sum(dialer.row_total(dial_counts, ["appointment_set_calls"])).alias("dialer_sets")))
    both = logged.join(recorded, "login", "full").fillna(0, ["logged_sets", "dialer_sets"])
    return both.withColumn("difference", F.col("logged_sets") - F.col("dialer_sets"))


def repeat_leads(call_log: DataFrame) -> DataFrame:
    """Leads with two or more distinct call rows.

    Rows are hashed by lead_id once; the row de-duplication, the per-lead
    counts and the distinct callers all group within that one partitioning,
    so the call log is shuffled a single time. A lead's rows are few, so no
    partition grows with a busy caller.
    """
    distinct_rows = with_notes_digest(call_log).repartition("lead_id").distinct()
    g = distinct_rows.groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("calls"), F.min("called_at").alias("first_called_at"),
        F.max("called_at").alias("last_called_at"), F.countDistinct(C.caller_key("caller")).alias("callers"))
    return g.where(F.col("calls") >= 2)


def bonus_counts(call_log: DataFrame, period: Period) -> DataFrame:
    rows = calls.filter_period(call_log.select("called_at", "bonus"), period)
    return rows.groupBy("bonus").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "counts_as_set", C.is_set("bonus"))


# Jobs over a folder of feeds.

def clean_call_log_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Null the missing-value tokens, write the typed table and return it as written."""
    cl = feeds(spark, folder, "call_log")["call_log"]
    path = out or sinks.fresh_run_path(spark, "clean_call_log")
    sinks.write_table(null_missing_tokens(cl.select(*CALL_LOG_COLUMNS)), path)
    return spark.read.parquet(path)


def call_log_rejects_job(spark: SparkSession, folder: str, span: Period = DATA_SPAN,
                         out: str | None = None) -> DataFrame:
    """Write rejected rows with their reason and the passing rows; return the rejects."""
    cl = feeds(spark, folder, "call_log")["call_log"]
    root = out or sinks.fresh_run_path(spark, "call_log_rejects")
    tagged = cl.withColumn("reason", reject_reason(span))
    sinks.write_table(tagged.where(F.col("reason").isNotNull())
                      .select("lead_id", "called_at", "caller", "bonus", "reason"), f"{root}/quarantine")
    sinks.write_table(tagged.where(F.col("reason").isNull()).select(*cl.columns), f"{root}/clean")
    return spark.read.parquet(f"{root}/quarantine")


def call_log_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates(feeds(spark, folder, "call_log")["call_log"])


def distinct_call_log_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    cl = feeds(spark, folder, "call_log")["call_log"]
    path = out or sinks.fresh_run_path(spark, "distinct_call_log")
    sinks.write_table(cl.select(*CALL_LOG_COLUMNS).distinct(), path)
    return spark.read.parquet(path)


def latest_lead_outcome_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_versions(feeds(spark, folder, "call_log")["call_log"])


def completed_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    return completed_sets(feeds(spark, folder, "call_log")["call_log"])


def calls_in_period_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return calls_in_period(feeds(spark, folder, "call_log")["call_log"], period)


def late_logged_calls_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_logged(feeds(spark, folder, "call_log")["call_log"])


def late_sets_by_agent_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    f = feeds(spark, folder, "call_log")
    return late_sets(f["call_log"], f["login_aliases"], period)


def agent_overturned_sets_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    f = feeds(spark, folder, "call_log")
    return overturned_sets(f["call_log"], f["login_aliases"], period)


def dialer_set_reconciliation_job(spark: SparkSession, folder: str, span: Period = DATA_SPAN) -> DataFrame:
    f = feeds(spark, folder, "call_log", "dial_counts")
    return set_reconciliation(f["call_log"], f["login_aliases"], f["dial_counts"], span)


def repeat_lead_calls_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_leads(feeds(spark, folder, "call_log")["call_log"])


def bonus_value_counts_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return bonus_counts(feeds(spark, folder, "call_log")["call_log"], period)


def export_scorecard_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD,
                         out: str | None = None) -> DataFrame:
    """Publish the period scorecard under <out>/agent_scorecard_<start>_<end> and read it back."""
    from callboard.plans.jobs import scorecard_feeds
    card = S.agent_scorecard(scorecard_feeds(spark, folder), period, ordered=False)
    path = sinks.export_report(card, out or sinks.work_path(spark, "exports"), period)
    return spark.read.parquet(path)


LEAD_SCHEMA = StructType([
    StructField("lead_id", LongType()), StructField("called_at", TimestampNTZType()), StructField("caller", StringType()),
    StructField("bonus", StringType()), StructField("campaign", StringType()), StructField("dealer", StringType()),
    StructField("logged_at", TimestampNTZType())])


class LeadTable:
    """The lead table: one row per lead_id, the latest version, in buckets by lead.

    ``merge`` upserts a batch of call-log rows: new leads are inserted and a
    known lead keeps whichever version is latest. Only the buckets of the
    batch's leads are rewritten. A failed merge leaves the table as it was;
    merging the same batch again yields the same rows.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.table = sinks.BucketedTable(spark, root, ["lead_id"], LEAD_SCHEMA, buckets)

    def create(self, rows: DataFrame) -> int:
        return self.table.replace(latest_versions(rows, with_count=False))

    def merge(self, batch: DataFrame) -> int:
        return self.table.merge(batch, merge_latest)

    def read(self) -> DataFrame:
        return self.table.read()
