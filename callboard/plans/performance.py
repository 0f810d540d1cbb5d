"""Pay and performance per agent and agent group: bonus payout, sets against expectation, group scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.functions import columns as C
from callboard.functions.params import REPORT_PERIOD, Period
from callboard.operators import calls, dialer, states, timecard
from callboard.plans import scorecard as S
from callboard.plans.call_log_jobs import with_notes_digest
from callboard.plans.jobs import feeds, scorecard_feeds
from callboard.plans.name_matching import match_blocks

# A bonus amount with white space around it: sign, then digits with optional cents.
AMOUNT_PATTERN = r"(?U)^\s*(-?)\$?([0-9]+(?:\.[0-9]{2})?)\s*\z"
# At least one character that is not white space.
FILLED_PATTERN = r"(?U)\S"


def bonus_payout(call_log: DataFrame, aliases: DataFrame, period: Period) -> DataFrame:
    """Bonus money per login: the exact sum, the calls that paid, and the texts that name no amount.

    Copies of an export row are paid once. Calls without a caller share the null
    login. Amounts are added per caller before old logins are merged. A total of over 16 digits, the work
    of a mistyped bonus, is null, so that it stops nobody else's payout.
    """
    sign, digits = (F.regexp_extract("bonus", AMOUNT_PATTERN, k) for k in (1, 2))
    amount = F.when(F.col("bonus").rlike(AMOUNT_PATTERN), F.concat(sign, digits).try_cast("decimal(28,2)"))
    rows = with_notes_digest(calls.filter_period(call_log, period)).distinct().select("caller", "bonus", amount.alias("amount"))
    per_key = rows.groupBy(C.caller_key("caller").alias("key")).agg(
        F.sum("amount").alias("total"), F.count_if(F.col("amount") > 0).alias("paid"),
        F.count_if(F.col("amount").isNull() & F.col("bonus").rlike(FILLED_PATTERN)).alias("odd"))
    return calls.map_aliases(per_key, aliases).groupBy("login").agg(
        F.coalesce(F.sum("total"), F.lit(0)).try_cast("decimal(18,2)").alias("bonus_total"),
        F.sum("paid").alias("paid_calls"), F.sum("odd").alias("unreadable"))


def sets_vs_expected(call_log: DataFrame, aliases: DataFrame, period: Period) -> DataFrame:
    """Sets per login beside those that the whole centre would book from the same campaigns.

    Both joins see counts per caller and campaign, never single calls.
    """
    rows = calls.filter_period(call_log.select("called_at", "caller", "bonus", "campaign"), period).where("caller is not null")
    counts = rows.groupBy(C.caller_key("caller").alias("key"), "campaign").agg(
        F.count("*").alias("calls"), F.count_if(C.is_set("bonus")).alias("sets"))
    rates = counts.groupBy(F.col("campaign").alias("of")).agg((F.sum("sets") / F.sum("calls")).alias("rate"))
    per_key = counts.join(rates, F.col("campaign").eqNullSafe(F.col("of"))).groupBy("key").agg(
        F.sum("calls").alias("calls"), F.sum("sets").alias("sets"), F.sum(F.col("calls") * F.col("rate")).alias("expected"))
    merged = calls.map_aliases(per_key, aliases).groupBy("login").agg(
        F.sum("calls").alias("calls"), F.sum("sets").alias("sets"), F.sum("expected").alias("expected_sets"))
    return merged.withColumn("set_index", C.ratio("sets", "expected_sets") * F.lit(100.0))


def group_scorecard(f: S.Feeds, period: Period = REPORT_PERIOD) -> DataFrame:
    """The period scorecard per agent group, with every rate recomputed from the group's sums.

    Copies of an export row count once and a login's email domains are added up, so each agent
    counts once. An agent needs sets, contacts, dials and calling hours to appear, and belongs to
    the alphabetically first group the dialer export gives it. Utilization covers only the agents
    that a timecard block matches.
    """
    sets = S.agent_sets(f.call_log, f.login_aliases, period, merge_aliases=True)
    contacts = S.contact_totals(f.contact_counts.distinct()).groupBy("login").agg(F.sum("contacts").alias("contacts"))
    exported = f.dial_counts.distinct()
    dials = dialer.with_login_total(exported, "dials").groupBy("login").agg(
        F.sum("dials").alias("dials"), F.min("agent_group").alias("agent_group"))
    hours = states.calling_hours_by_email(f.agent_states.distinct()).groupBy("login").agg(
        C.round2(F.sum("calling_hours")).alias("calling_hours"))
    blocks = match_blocks(timecard.blocks(f.timecard_lines, f.nickname_map), f.nickname_map, f.dial_counts, keep=("paid_hours",))
    paid = blocks.where("login is not null").groupBy(F.col("login").alias("paid_login")).agg(F.sum("paid_hours").alias("paid_hours"))

    agents = sets.join(contacts, "login").join(dials, "login").join(hours, "login")
    agents = agents.join(paid, F.lower("login") == F.col("paid_login"), "left").withColumn(
        "rounded", C.tier_round_hours("calling_hours"))
    sums = agents.groupBy("agent_group").agg(
        F.count("*").alias("agents"), *[F.sum(c).alias(c) for c in ("dials", "contacts", "sets", "calling_hours", "paid_hours")],
        F.sum("rounded").alias("calling_hours_rounded"),
        F.sum(F.when(F.col("paid_hours").isNotNull(), F.col("calling_hours"))).alias("matched_hours"))
    return sums.select(
        "agent_group", "agents", "dials", "contacts", "sets",
        C.round2(C.ratio("sets", "dials") * F.lit(100.0)).alias("sets_per_dial_pct"),
        C.round2(C.ratio("sets", "contacts")).alias("sets_per_contact"),
        "calling_hours", "calling_hours_rounded",
        C.round2(C.ratio("sets", "calling_hours_rounded")).alias("sets_per_hour"), "paid_hours",
        (C.ratio("matched_hours", "paid_hours") * F.lit(100.0)).alias("utilization_pct"))


def agent_bonus_payout_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    f = feeds(spark, folder, "call_log")
    return bonus_payout(f["call_log"], f["login_aliases"], period)


def agent_sets_vs_expected_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    f = feeds(spark, folder, "call_log")
    return sets_vs_expected(f["call_log"], f["login_aliases"], period)


def agent_group_scorecard_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return group_scorecard(scorecard_feeds(spark, folder), period)
