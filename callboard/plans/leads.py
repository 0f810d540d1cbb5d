"""What happens to leads over their calls: sets that are undone, won back, and by whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callboard.functions import columns as C
from callboard.operators import calls
from callboard.operators.graph import weighted_ranks
from callboard.plans.jobs import feeds
from callboard.sources.sinks import stored

DAY_MICROS = 86_400_000_000


def dated_outcomes(call_log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each different ``lead_id``, ``login``, ``called_at`` and ``won`` (whether the call was a set)."""
    rows = call_log.where("called_at is not null and caller is not null").select(
        "lead_id", "called_at", C.caller_key("caller").alias("key"), C.is_set("bonus").alias("won")).distinct()
    return calls.map_aliases(rows, aliases).select("lead_id", "login", "called_at", "won")


def survival_of_sets(call_log: DataFrame) -> DataFrame:
    """How long sets last: per age in days, the sets at risk, those undone and the share that survives it.

    A lead counts from its first set on and is undone by the first later call without one. Sets that
    still stand count until the end of the log and then leave the sets at risk, so recent sets
    don't make the share look better or worse (the product-limit estimate).
    """
    rows = call_log.where("called_at is not null").select("lead_id", "called_at", C.is_set("bonus").alias("won"))
    first = rows.where("won").groupBy("lead_id").agg(F.min("called_at").alias("set_at"))
    lost = rows.where("not won").join(first, "lead_id").where("called_at > set_at").groupBy("lead_id").agg(F.min("called_at").alias("lost_at"))
    end = rows.agg(F.max("called_at").cast("string")).first()[0]
    age = F.floor(F.timestamp_diff("MICROSECOND", F.col("set_at"), F.coalesce("lost_at", F.lit(end).cast("timestamp_ntz"))) / DAY_MICROS)
    ages = first.join(lost, "lead_id", "left").groupBy(age.alias("age_days")).agg(
        F.count("*").alias("sets"), F.count("lost_at").alias("undone"))
    # One row per day of the log from here on.
    ages = ages.withColumn("at_risk", F.sum("sets").over(Window.orderBy(F.desc("age_days")))).where("undone > 0")
    survived = F.product(1 - F.col("undone") / F.col("at_risk")).over(Window.orderBy("age_days"))
    return ages.select("age_days", "at_risk", "undone", (survived * 100).alias("surviving_pct"))


def leads_set_again(call_log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Leads that one agent set, that were then lost, and that another agent set later.

    Per lead and pair of logins: the first set of the earlier agent, and the first set of the later one
    that has a lost call between them, whoever made it.
    """
    outcomes = stored(dated_outcomes(call_log, aliases), "dated-outcomes")
    first = outcomes.where("won").groupBy("lead_id", F.col("login").alias("first_login")).agg(F.min("called_at").alias("first_set_at"))
    # Of calls at one moment the sets come first, so that a loss at the same time isn't before them.
    so_far = Window.partitionBy("lead_id").orderBy("called_at", F.desc("won")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    again = outcomes.withColumn("lost_at", F.max(F.when(~F.col("won"), F.col("called_at"))).over(so_far)).where("won and lost_at is not null")
    again = again.groupBy("lead_id", F.col("login").alias("later_login"), "lost_at").agg(F.min("called_at").alias("set_at"))
    return first.join(again, "lead_id").where("first_login <> later_login and lost_at > first_set_at").groupBy(
        "lead_id", "first_login", "later_login").agg(F.first("first_set_at").alias("first_set_at"), F.min("set_at").alias("set_again_at"))


def handover_ranks(call_log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Agents ranked by the leads they set after others lost them, where leads of strong rescuers count for more."""
    outcomes = dated_outcomes(call_log, aliases)
    per_login = outcomes.groupBy("lead_id", "login").agg(
        F.min(F.when(~F.col("won"), F.col("called_at"))).alias("lost_at"), F.max(F.when(F.col("won"), F.col("called_at"))).alias("set_at"))
    per_login = stored(per_login, "lead-outcomes")
    lost = per_login.where("lost_at is not null").select("lead_id", F.col("login").alias("a"), "lost_at")
    won = per_login.where("set_at is not null").select("lead_id", F.col("login").alias("b"), "set_at")
    handed = stored(lost.join(won, "lead_id").where("a <> b and set_at > lost_at").select("lead_id", "a", "b"), "handovers")
    ranks = weighted_ranks(handed.groupBy("a", "b").agg(F.count("*").alias("weight")))
    rescued = handed.select("lead_id", F.col("b").alias("node")).distinct().groupBy("node").agg(F.count("*").alias("rescued"))
    given = handed.select("lead_id", F.col("a").alias("node")).distinct().groupBy("node").agg(F.count("*").alias("lost"))
    return ranks.join(rescued, "node", "left").join(given, "node", "left").fillna(0, ["rescued", "lost"]).select(
        F.col("node").alias("login"), "rescued", "lost", "rank")


def set_survival_job(spark: SparkSession, folder: str) -> DataFrame:
    return survival_of_sets(feeds(spark, folder, "call_log")["call_log"])


def lead_call_patterns_job(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder, "call_log")
    return leads_set_again(f["call_log"], f["login_aliases"])


def lead_handover_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder, "call_log")
    return handover_ranks(f["call_log"], f["login_aliases"])
