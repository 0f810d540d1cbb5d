"""Activity reports over time: sets per day and week, rankings, trends, mixes.

Set rows are counted per (day, caller key) before old logins are mapped, so
the alias join and every window below see one row per agent and day, never
one per call. Windows are partitioned by agent or by day, so each holds at
most a month of days or one day's agents.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callboard.functions import columns as C
from callboard.functions.params import (CURRENT_FORTNIGHT, DATA_SPAN, PREVIOUS_FORTNIGHT,
                                        REPORT_PERIOD, Period)
from callboard.operators import calls, states
from callboard.plans import scorecard as S
from callboard.plans.call_log_jobs import with_notes_digest
from callboard.plans.jobs import feeds


def _set_rows(call_log: DataFrame, period: Period) -> DataFrame:
    return calls.period_set_rows(call_log.select("called_at", "caller", "bonus"), period)


def daily_sets(call_log: DataFrame, aliases: DataFrame, period: Period) -> DataFrame:
    """(call_date, login, sets) with old logins merged into current ones."""
    rows = _set_rows(call_log, period).withColumn("call_date", F.to_date("called_at"))
    return calls.sets_per_login_merged(rows, aliases, by=("call_date",)).select("call_date", "login", "sets")


def calendar(spark: SparkSession, period: Period, name: str = "day") -> DataFrame:
    """One row per day of the period."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(period.start), F.lit(period.end), F.expr("INTERVAL 1 DAY"))).alias(name))


def center_activity(spark: SparkSession, call_log: DataFrame, agent_states: DataFrame, span: Period) -> DataFrame:
    """Daily totals of the whole centre; days without data give zeros."""
    cl = calls.filter_period(call_log.select("called_at", "caller", "bonus"), span)
    by_day = cl.groupBy(F.to_date("called_at").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(C.is_set("bonus"), 1)).alias("sets"),
        F.countDistinct(C.caller_key("caller")).alias("callers"))
    st = agent_states.select("work_date", "on_call", "ready").withColumn("day", states.work_day())
    st = st.where(F.col("day").between(F.lit(span.start), F.lit(span.end)))
    st_day = st.groupBy("day").agg(F.count(F.lit(1)).alias("state_rows"),
                                   F.sum(states.row_calling_hours()).alias("calling_hours"))
    out = calendar(spark, span).join(by_day, "day", "left").join(st_day, "day", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "day", F.coalesce("calls", zero).alias("calls"), F.coalesce("sets", zero).alias("sets"),
        F.coalesce("callers", zero).alias("callers"), F.coalesce("state_rows", zero).alias("state_rows"),
        F.coalesce("calling_hours", F.lit(0.0)).alias("calling_hours"))


def week_start(d) -> F.Column:
    """Monday of the week of date ``d``."""
    return F.date_trunc("week", d).cast("date")


def weekly_activity(call_log: DataFrame, aliases: DataFrame, agent_states: DataFrame, span: Period) -> DataFrame:
    rows = _set_rows(call_log, span).withColumn("week_start", week_start(F.col("called_at")))
    sets = calls.sets_per_login_merged(rows, aliases, by=("week_start",))
    st = (agent_states.withColumn("_day", states.work_day())
          .where(F.col("_day").between(F.lit(span.start), F.lit(span.end)))
          .withColumn("week_start", week_start(F.col("_day")))
          .withColumn("login", C.email_login("email")))
    sums = states.part_sums(st.where(F.col("email").isNotNull()), ["week_start", "login"])
    hours = sums.select("week_start", "login", states.calling_hours_col().alias("calling_hours"))
    return sets.join(hours, ["week_start", "login"], "full").select("week_start", "login", "sets", "calling_hours")


def top_setters(daily: DataFrame, top: int = 3) -> DataFrame:
    """Per day, logins ranked by sets (ties share a rank); ranks up to ``top`` kept."""
    w = Window.partitionBy("call_date").orderBy(F.desc("sets"))
    return daily.withColumn("rank", F.rank().over(w).cast("long")).where(F.col("rank") <= top)


def cumulative(daily: DataFrame) -> DataFrame:
    w = (Window.partitionBy("login").orderBy("call_date")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_sets", F.sum("sets").over(w).cast("long"))


def rolling(daily: DataFrame, days: int = 7) -> DataFrame:
    """Sets over the trailing ``days`` calendar days ending on each row's day."""
    epoch = F.lit(_dt.date(1970, 1, 1))
    w = (Window.partitionBy("login").orderBy(F.datediff("call_date", epoch))
         .rangeBetween(-(days - 1), Window.currentRow))
    return daily.withColumn("sets_7d", F.sum("sets").over(w).cast("long"))


def period_over_period(call_log: DataFrame, aliases: DataFrame, previous: Period, current: Period) -> DataFrame:
    span = Period(min(previous.start, current.start), max(previous.end, current.end))
    rows = _set_rows(call_log, span)
    rows = rows.withColumn("_cur", calls.in_period("called_at", current)).withColumn(
        "_prev", calls.in_period("called_at", previous))
    per_key = rows.groupBy(C.caller_key("caller").alias("key")).agg(
        F.count(F.when(F.col("_prev"), 1)).alias("p"), F.count(F.when(F.col("_cur"), 1)).alias("c"))
    mapped = calls.map_aliases(per_key, aliases).groupBy("login").agg(
        F.sum("p").cast("long").alias("previous_sets"), F.sum("c").cast("long").alias("current_sets"))
    mapped = mapped.where((F.col("previous_sets") > 0) | (F.col("current_sets") > 0))
    change = F.col("current_sets") - F.col("previous_sets")
    return mapped.select("login", "previous_sets", "current_sets", change.alias("change"),
                         C.round2(C.ratio(change, "previous_sets") * F.lit(100.0)).alias("change_pct"))


def period_rows(call_log: DataFrame, period: Period, *cols: str) -> DataFrame:
    return calls.filter_period(call_log.select("called_at", "bonus", *cols), period)


def by_campaign(call_log: DataFrame, period: Period) -> DataFrame:
    g = period_rows(call_log, period, "campaign").groupBy("campaign").agg(
        F.count(F.lit(1)).alias("calls"), F.count(F.when(C.is_set("bonus"), 1)).alias("sets"))
    return g.withColumn("set_rate_pct", C.round2(C.ratio("sets", "calls") * F.lit(100.0)))


def by_dealer(call_log: DataFrame, period: Period) -> DataFrame:
    rows = calls.filter_sets(period_rows(call_log, period, "dealer", "caller"))
    return rows.groupBy("dealer").agg(F.count(F.lit(1)).alias("sets"),
                                      F.countDistinct(C.caller_key("caller")).alias("setters"))


def by_hour(call_log: DataFrame, period: Period) -> DataFrame:
    return period_rows(call_log, period).groupBy(F.hour("called_at").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("calls"), F.count(F.when(C.is_set("bonus"), 1)).alias("sets"))


def first_last_call(call_log: DataFrame) -> DataFrame:
    rows = call_log.select("called_at", "caller").where(F.col("caller").isNotNull())
    return rows.groupBy(C.caller_key("caller").alias("caller_key")).agg(
        F.count(F.lit(1)).alias("calls"), F.min("called_at").alias("first_call"),
        F.max("called_at").alias("last_call"),
        F.countDistinct(F.to_date("called_at")).alias("active_days"))


def idle(agent_states: DataFrame, call_log: DataFrame, aliases: DataFrame, period: Period) -> DataFrame:
    hours = S.agent_calling_hours(agent_states).groupBy("login").agg(F.sum("calling_hours").alias("calling_hours"))
    setters = S.agent_sets(call_log, aliases, period).select("login")
    return hours.where(F.col("calling_hours") > 0).join(setters, "login", "left_anti")


def leaderboard(sets: DataFrame) -> DataFrame:
    """Logins ranked by sets; ties share a rank and the next rank skips.

    The rank is counted from a histogram of set counts (one row per distinct
    count), so no single task has to order every login.
    """
    hist = sets.groupBy("sets").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.desc("sets")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select("sets", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("long").alias("rank"))
    return sets.join(ranks, "sets").select("login", "sets", "rank").orderBy(F.desc("sets"))


def call_sessions(call_log: DataFrame, aliases: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """An agent's calls grouped into sessions, which end with a pause of over ``pause_minutes``.

    Calls in one window as long as a pause are never parted, so they are first added up per window. The
    steps that go through an agent's calls in order then see no more rows than there are windows.
    """
    rows = with_notes_digest(call_log.where("called_at is not null and caller is not null")).distinct()
    window = F.window("called_at", f"{pause_minutes} minutes").start.alias("window")
    sums = [F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("calls").alias("calls"), F.sum("sets").alias("sets")]
    per_key = rows.groupBy(C.caller_key("caller").alias("key"), window).agg(
        F.min("called_at").alias("started_at"), F.max("called_at").alias("ended_at"),
        F.count("*").alias("calls"), F.count_if(C.is_set("bonus")).alias("sets"))
    windows = calls.map_aliases(per_key, aliases).groupBy("login", "window").agg(*sums)
    in_order = Window.partitionBy("login").orderBy("window")
    pause = F.timestamp_diff("MICROSECOND", F.lag("ended_at").over(in_order), F.col("started_at"))
    opens = F.coalesce(pause > pause_minutes * 60_000_000, F.lit(True)).cast("long")
    return windows.withColumn("opens", opens).withColumn("session", F.sum("opens").over(in_order)).groupBy(
        "login", "session").agg(*sums).drop("session")


# Jobs over a folder of feeds.

def daily_agent_sets_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    f = feeds(spark, folder, "call_log")
    return daily_sets(f["call_log"], f["login_aliases"], period)


def daily_center_activity_job(spark: SparkSession, folder: str, span: Period = DATA_SPAN) -> DataFrame:
    f = feeds(spark, folder, "call_log", "agent_states")
    return center_activity(spark, f["call_log"], f["agent_states"], span)


def weekly_agent_activity_job(spark: SparkSession, folder: str, span: Period = DATA_SPAN) -> DataFrame:
    f = feeds(spark, folder, "call_log", "agent_states")
    return weekly_activity(f["call_log"], f["login_aliases"], f["agent_states"], span)


def top_setters_per_day_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return top_setters(daily_agent_sets_job(spark, folder, period))


def cumulative_sets_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return cumulative(daily_agent_sets_job(spark, folder, period))


def rolling_7day_sets_job(spark: SparkSession, folder: str, span: Period = DATA_SPAN) -> DataFrame:
    return rolling(daily_agent_sets_job(spark, folder, span))


def period_over_period_sets_job(spark: SparkSession, folder: str, previous: Period = PREVIOUS_FORTNIGHT,
                                current: Period = CURRENT_FORTNIGHT) -> DataFrame:
    f = feeds(spark, folder, "call_log")
    return period_over_period(f["call_log"], f["login_aliases"], previous, current)


def sets_by_campaign_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return by_campaign(feeds(spark, folder, "call_log")["call_log"], period)


def sets_by_dealer_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return by_dealer(feeds(spark, folder, "call_log")["call_log"], period)


def sets_by_hour_of_day_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return by_hour(feeds(spark, folder, "call_log")["call_log"], period)


def agent_first_last_call_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_last_call(feeds(spark, folder, "call_log")["call_log"])


def idle_agents_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    f = feeds(spark, folder, "call_log", "agent_states")
    return idle(f["agent_states"], f["call_log"], f["login_aliases"], period)


def set_leaderboard_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    f = feeds(spark, folder, "call_log")
    return leaderboard(S.agent_sets(f["call_log"], f["login_aliases"], period))


def period_calling_hours_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    st = feeds(spark, folder, "agent_states")["agent_states"]
    return S.agent_calling_hours(states.filter_work_period(st, period))


def agent_daily_calling_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    st = feeds(spark, folder, "agent_states")["agent_states"]
    st = st.withColumn("_day", states.work_day()).where(F.col("email").isNotNull() & F.col("_day").isNotNull())
    sums = states.part_sums(st, ["email", F.col("_day").alias("work_date")])
    return sums.select("email", "work_date", states.calling_hours_col().alias("calling_hours"))


def agent_call_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder, "call_log")
    return call_sessions(f["call_log"], f["login_aliases"])
