"""Report jobs over a folder of feed tables.

Each job takes a session and the folder holding the feed tables and returns
a DataFrame; jobs that publish a table also write it, under the session's
shared work folder. Period defaults are the bundled feeds' reporting period
and data span (see ``callboard.functions.params``); every job accepts others.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.functions.params import REPORT_PERIOD, Period
from callboard.plans import scorecard as S
from callboard.sources.csv_exports import load_csv_feeds
from callboard.sources.feeds import LOOKUPS, SCORECARD_FEEDS, load_feeds, lookup_or_empty
from callboard.sources.sinks import export_report


def scorecard_feeds(spark: SparkSession, folder: str) -> S.Feeds:
    """The five activity feeds (all required) and the two lookups (empty when absent)."""
    found = load_feeds(spark, folder, SCORECARD_FEEDS, optional=LOOKUPS)
    return S.Feeds(
        call_log=found["call_log"], contact_counts=found["contact_counts"],
        dial_counts=found["dial_counts"], agent_states=found["agent_states"],
        timecard_lines=found["timecard_lines"],
        login_aliases=lookup_or_empty(spark, found, "login_aliases"),
        nickname_map=lookup_or_empty(spark, found, "nickname_map"))


def feeds(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Named feeds, required, plus the two lookups when present (empty otherwise)."""
    found = load_feeds(spark, folder, [n for n in names if n not in LOOKUPS], optional=LOOKUPS)
    for n in LOOKUPS:
        found[n] = lookup_or_empty(spark, found, n)
    return found


def agent_sets(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    f = feeds(spark, folder, "call_log")
    return S.agent_sets(f["call_log"], f["login_aliases"], period)


def agent_contact_totals(spark: SparkSession, folder: str) -> DataFrame:
    return S.contact_totals(feeds(spark, folder, "contact_counts")["contact_counts"])


def agent_dials(spark: SparkSession, folder: str) -> DataFrame:
    return S.dial_totals(feeds(spark, folder, "dial_counts")["dial_counts"]).select("email", "login", "dials")


def agent_contacts(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    f = feeds(spark, folder, "call_log", "contact_counts")
    return S.agent_contacts(f["contact_counts"], S.agent_sets(f["call_log"], f["login_aliases"], period))


def agent_conversion(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    f = feeds(spark, folder, "call_log", "contact_counts", "dial_counts")
    sets = S.agent_sets(f["call_log"], f["login_aliases"], period)
    return S.agent_conversion(S.agent_contacts(f["contact_counts"], sets), f["dial_counts"])


def agent_calling_hours(spark: SparkSession, folder: str) -> DataFrame:
    return S.agent_calling_hours(feeds(spark, folder, "agent_states")["agent_states"])


def agent_productivity(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    f = feeds(spark, folder, "call_log", "contact_counts", "dial_counts", "agent_states")
    sets = S.agent_sets(f["call_log"], f["login_aliases"], period)
    conv = S.agent_conversion(S.agent_contacts(f["contact_counts"], sets), f["dial_counts"])
    return S.agent_productivity(conv, S.agent_calling_hours(f["agent_states"]))


def agent_paid_hours(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder, "timecard_lines")
    return S.agent_paid_hours(f["timecard_lines"], f["nickname_map"])


def agent_scorecard(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return S.agent_scorecard(scorecard_feeds(spark, folder), period)


def agent_scorecard_merged_aliases(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return S.agent_scorecard(scorecard_feeds(spark, folder), period, merge_aliases=True)


def agent_scorecard_percent_text(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return S.agent_scorecard(scorecard_feeds(spark, folder), period, percent_text=True)


def agent_scorecard_period_hours(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return S.agent_scorecard(scorecard_feeds(spark, folder), period, period_hours=True)


def csv_scorecard_feeds(spark: SparkSession, paths: dict[str, str], time_format: str | None = None) -> S.Feeds:
    """The scorecard feeds read from the raw CSV exports, keyed by feed name.

    ``time_format`` is the pattern of the call times, such as ``MM/dd/yyyy HH:mm:ss``; ISO by default.
    """
    found = load_csv_feeds(spark, paths, SCORECARD_FEEDS, time_format)
    return S.Feeds(
        call_log=found["call_log"], contact_counts=found["contact_counts"],
        dial_counts=found["dial_counts"], agent_states=found["agent_states"],
        timecard_lines=found["timecard_lines"],
        login_aliases=found["login_aliases"], nickname_map=found["nickname_map"])


def agent_scorecard_from_csv(spark: SparkSession, paths: dict[str, str],
                             period: Period = REPORT_PERIOD, time_format: str | None = None) -> DataFrame:
    """The period scorecard straight from the CSV exports."""
    return S.agent_scorecard(csv_scorecard_feeds(spark, paths, time_format), period)


def publish_report_from_exports(spark: SparkSession, paths: dict[str, str], start: str, end: str, out: str,
                                time_format: str | None = None, lookups: dict[str, DataFrame] | None = None) -> str:
    """Publish the period scorecard under ``out``, straight from the five raw CSV exports; returns its folder.

    ``start`` and ``end`` are days in YYYY-MM-DD form. ``lookups`` may hold the tables login_aliases and
    nickname_map, in place of CSV files of these names. A missing export, a day that doesn't exist, a call time
    in another format or a timecard block without one totals line stops the job before anything is published.
    Dials and contacts are published as doubles, since an export may hold fractions: all reports share one schema.
    """
    period = Period.of(start, end)
    feeds = replace(csv_scorecard_feeds(spark, paths, time_format), **(lookups or {}))
    card = S.agent_scorecard(feeds, period, ordered=False)
    return export_report(card.withColumns({c: F.col(c).cast("double") for c in ("dials", "contacts")}), out, period)
