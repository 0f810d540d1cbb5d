"""The per-agent scorecard, built step by step from the five feeds.

Each step is a pure function from DataFrames to a DataFrame, so a caller can
stop at any step, or swap one input (for instance period-only calling hours).
The joins follow the report's rules on purpose:

* the sets, contacts, dials and hours steps are inner joins on the login, so
  an agent missing from any activity feed drops out;
* old logins are mapped after counting, so one agent can keep several rows
  (``merge_aliases=True`` maps first and gives one row per login);
* the payroll side is joined last, by display name, with a full outer join.

All joins meet aggregated rows (one per agent or per timecard block), never
raw calls, so their inputs stay small however large the call log grows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions import columns as C
from callboard.functions.params import NO_SET_SENTINEL, REPORT_PERIOD, Period
from callboard.operators import calls, dialer, states, timecard


@dataclass(frozen=True)
class Feeds:
    call_log: DataFrame
    contact_counts: DataFrame
    dial_counts: DataFrame
    agent_states: DataFrame
    timecard_lines: DataFrame
    login_aliases: DataFrame
    nickname_map: DataFrame


SCORECARD_COLUMNS = (
    "display_name", "dials", "contacts", "sets", "sets_per_dial_pct", "sets_per_contact",
    "calling_hours", "whole_hours", "calling_hours_rounded", "sets_per_hour", "paid_hours",
    "utilization_pct",
)


def agent_sets(call_log: DataFrame, aliases: DataFrame, period: Period = REPORT_PERIOD,
               merge_aliases: bool = False, sentinel: str = NO_SET_SENTINEL) -> DataFrame:
    """(login, sets): set rows of the period counted per lower-cased caller.

    By default the key is mapped to its current login after counting, so two
    keys of one agent give two rows; ``merge_aliases`` counts per mapped login.
    """
    rows = calls.period_set_rows(call_log.select("called_at", "caller", "bonus"), period, sentinel)
    if merge_aliases:
        return calls.sets_per_login_merged(rows, aliases).select("login", "sets")
    return calls.sets_per_key_mapped(rows, aliases).select("login", "sets")


def contact_totals(contact_counts: DataFrame) -> DataFrame:
    """(email, login, contacts) per contact-export row."""
    return dialer.with_login_total(contact_counts, "contacts").select("email", "login", "contacts")


def dial_totals(dial_counts: DataFrame) -> DataFrame:
    """(email, login, first_name, last_name, dials) per dialer-export row."""
    return dialer.with_login_total(dial_counts, "dials").select(
        "email", "login", "first_name", "last_name", "dials")


def agent_contacts(contact_counts: DataFrame, sets: DataFrame) -> DataFrame:
    """(login, contacts, sets): contact rows paired with set rows on the exact login."""
    return contact_totals(contact_counts).select("login", "contacts").join(sets, "login", "inner")


def agent_conversion(contacts_sets: DataFrame, dial_counts: DataFrame) -> DataFrame:
    """Contacts and sets with dials, display name and both conversion ratios."""
    dials = dial_totals(dial_counts).select("login", "first_name", "last_name", "dials")
    j = contacts_sets.join(dials, "login", "inner")
    return j.select(
        "login", "contacts", "sets",
        C.display_name("first_name", "last_name").alias("display_name"),
        "last_name", "dials",
        C.round2(C.ratio("sets", "dials") * F.lit(100.0)).alias("sets_per_dial_pct"),
        C.round2(C.ratio("sets", "contacts")).alias("sets_per_contact"))


def agent_calling_hours(agent_states: DataFrame) -> DataFrame:
    """(login, calling_hours), one row per distinct email over the state rows given."""
    return states.calling_hours_by_email(agent_states).select("login", "calling_hours")


def agent_productivity(conversion: DataFrame, hours: DataFrame) -> DataFrame:
    """Conversion rows with calling hours, whole hours, tier-rounded hours and sets per hour."""
    j = conversion.join(hours, "login", "inner")
    ch = C.round2("calling_hours")
    j = j.withColumn("calling_hours", ch)
    return j.select(
        "display_name", "dials", "contacts", "sets", "sets_per_dial_pct", "sets_per_contact",
        "calling_hours",
        C.whole_hours("calling_hours").alias("whole_hours"),
        C.tier_round_hours("calling_hours").alias("calling_hours_rounded"),
    ).withColumn("sets_per_hour", C.ratio("sets", "calling_hours_rounded"))


def agent_paid_hours(timecard_lines: DataFrame, nicknames: DataFrame) -> DataFrame:
    """(display_name, paid_hours), one row per timecard block."""
    return timecard.blocks(timecard_lines, nicknames).select("display_name", "paid_hours")


def combine_with_payroll(productivity: DataFrame, paid: DataFrame, percent_text: bool = False,
                         ordered: bool = True) -> DataFrame:
    """Full outer join on display name, utilization, final rounding and order by sets."""
    j = productivity.join(paid, "display_name", "full")
    util = F.try_divide(F.col("calling_hours"), F.col("paid_hours")) * F.lit(100.0)
    util_col = C.percent_text(util).alias("utilization_text") if percent_text else util.alias("utilization_pct")
    out = j.select(
        "display_name", "dials", "contacts", "sets", "sets_per_dial_pct", "sets_per_contact",
        "calling_hours", "whole_hours", "calling_hours_rounded",
        C.round2("sets_per_hour").alias("sets_per_hour"), "paid_hours", util_col)
    return out.orderBy(F.desc_nulls_last("sets"), F.asc_nulls_last("display_name")) if ordered else out


def productivity_rows(f: Feeds, period: Period = REPORT_PERIOD, merge_aliases: bool = False,
                      hours: DataFrame | None = None, sets: DataFrame | None = None) -> DataFrame:
    """Steps up to the productivity table, with optional calling-hours and set-count overrides."""
    if sets is None:
        sets = agent_sets(f.call_log, f.login_aliases, period, merge_aliases)
    conv = agent_conversion(agent_contacts(f.contact_counts, sets), f.dial_counts)
    hours = agent_calling_hours(f.agent_states) if hours is None else hours
    return agent_productivity(conv, hours)


def agent_scorecard(f: Feeds, period: Period = REPORT_PERIOD, merge_aliases: bool = False,
                    percent_text: bool = False, period_hours: bool = False,
                    sets: DataFrame | None = None, paid: DataFrame | None = None,
                    ordered: bool = True) -> DataFrame:
    """The full report for a period.

    ``period_hours`` takes calling hours from the period's state rows only, so
    hours and sets cover the same days; by default the whole export counts.
    ``sets`` supplies (login, sets) counted elsewhere, such as by a stream,
    in place of counting the call log, and ``paid`` supplies (display_name,
    paid_hours) in place of reading the timecard. Without ``ordered`` the rows
    come in no order, which saves a sort where none is needed.
    """
    hours = None
    if period_hours:
        hours = agent_calling_hours(states.filter_work_period(f.agent_states, period))
    prod = productivity_rows(f, period, merge_aliases, hours, sets)
    paid = agent_paid_hours(f.timecard_lines, f.nickname_map) if paid is None else paid
    return combine_with_payroll(prod, paid, percent_text, ordered)
