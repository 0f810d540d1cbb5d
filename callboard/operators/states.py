"""Operators on the daily time-in-state export.

Durations are 'H:M:S' texts. Hours, minutes and seconds are summed
separately per group and only then turned into hours, so the result depends
on the three sums and not on how rows are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions import columns as C
from callboard.functions.params import CALLING_STATES, STATE_COLUMNS, WORK_DATE_FORMAT, Period

_PARTS = ("h", "m", "s")


def work_day(col: str = "work_date") -> Column:
    """work_date read as a yyyy/MM/dd date; unreadable text gives null."""
    return F.try_to_date(F.col(col), WORK_DATE_FORMAT)


def filter_work_period(states: DataFrame, period: Period) -> DataFrame:
    d = work_day()
    return states.where(d.between(F.lit(period.start), F.lit(period.end)))


def part_sums(states: DataFrame, keys: list[str | Column], states_used=CALLING_STATES,
              strict: bool = True, **more: Column) -> DataFrame:
    """Per group, the separate sums of hour, minute and second parts of each state.

    ``more`` names further aggregates to take in the same pass.

    With ``strict`` a malformed duration fails the job; otherwise it adds
    nothing. A state with no values sums to 0.
    """
    aggs = []
    for st in states_used:
        for i, p in enumerate(_PARTS):
            aggs.append(F.coalesce(F.sum(C.hms_part(st, i, strict)), F.lit(0).cast("long")).alias(f"{st}_{p}"))
    return states.groupBy(*keys).agg(*aggs, *[c.alias(name) for name, c in more.items()])


def with_state_hours(sums: DataFrame, states_used=CALLING_STATES) -> DataFrame:
    """Add ``<state>`` hours, each rounded to 2 decimals half-even."""
    return sums.withColumns({st: C.state_hours(f"{st}_h", f"{st}_m", f"{st}_s") for st in states_used})


def calling_hours_col(states_used=CALLING_STATES) -> Column:
    """Calling hours: the sum of the rounded hours of the calling states."""
    expr = None
    for st in states_used:
        h = C.state_hours(f"{st}_h", f"{st}_m", f"{st}_s")
        expr = h if expr is None else expr + h
    return expr


def calling_hours(states: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Calling hours per group of the state rows given."""
    sums = part_sums(states, keys)
    return sums.select(*[k if isinstance(k, str) else k for k in sums.columns[:len(keys)]],
                       calling_hours_col().alias("calling_hours"))


def calling_hours_by_email(states: DataFrame) -> DataFrame:
    """(email, login, calling_hours): one row per distinct non-null email."""
    rows = states.where(F.col("email").isNotNull())
    return (calling_hours(rows, ["email"])
            .withColumn("login", C.email_login("email"))
            .select("email", "login", "calling_hours"))


def row_calling_hours(state_cols=CALLING_STATES) -> Column:
    """Unrounded calling hours of one state row; null cells add nothing, bad cells fail."""
    expr = None
    for st in state_cols:
        h = C.decimal_hours(C.hms_part(st, 0), C.hms_part(st, 1), C.hms_part(st, 2))
        h = F.coalesce(h, F.lit(0.0))
        expr = h if expr is None else expr + h
    return expr


def bad_cells(states: DataFrame, state_cols=STATE_COLUMNS) -> DataFrame:
    """(email, work_date, state, value) for each non-null cell that is not a valid duration."""
    long = states.select("email", "work_date", *state_cols).unpivot(
        ["email", "work_date"], list(state_cols), "state", "value")
    return long.where(F.col("value").isNotNull() & ~C.hms_valid("value"))
