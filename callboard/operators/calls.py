"""Operators on the leads call log.

The call log is the one table that grows with the data, so every operator
here filters before it shuffles, and counts per key before it joins: joins see
one row per agent key (or per key and day), never one row per call. A login
that holds a large share of all calls therefore costs no more than any other,
since Spark combines counts map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions import columns as C
from callboard.functions.params import NO_SET_SENTINEL, Period


def in_period(ts: str | Column, period: Period) -> Column:
    """The calendar day of ``ts`` lies in the period, both ends inclusive; null is out.

    Written as a half-open timestamp range so that it reaches the Parquet
    scan as pushed filters.
    """
    t = C.col(ts)
    return (t >= C.clock_time(period.start_ts)) & (t < C.clock_time(period.end_exclusive))


def filter_period(df: DataFrame, period: Period, ts: str = "called_at") -> DataFrame:
    return df.where(in_period(ts, period))


def filter_sets(df: DataFrame, bonus: str = "bonus", sentinel: str = NO_SET_SENTINEL) -> DataFrame:
    """Rows whose bonus text is not exactly the sentinel; a blank bonus is a set."""
    return df.where(C.is_set(bonus, sentinel))


def period_set_rows(call_log: DataFrame, period: Period, sentinel: str = NO_SET_SENTINEL) -> DataFrame:
    """Set rows of the period with a caller: the input of every per-agent set count."""
    return filter_sets(filter_period(call_log, period), sentinel=sentinel).where(F.col("caller").isNotNull())


def map_aliases(df: DataFrame, aliases: DataFrame, key: str = "key", out: str = "login") -> DataFrame:
    """Replace a key that equals an alias by its canonical login, in one step.

    Chains of aliases are not followed. ``aliases`` is unique on ``alias``, so
    the left join never multiplies rows; it is a small lookup that Spark
    broadcasts when its measured size is under the broadcast threshold.
    """
    lookup = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    joined = df.join(lookup, df[key] == lookup["_alias"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_canonical"), F.col(key))).drop("_alias", "_canonical")


def count_by_key(set_rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Set rows counted per lower-cased caller key (and any extra grouping columns)."""
    return (set_rows.where(F.col("caller").isNotNull())
            .groupBy(*by, C.caller_key("caller").alias("key"))
            .agg(F.count(F.lit(1)).alias("sets")))


def sets_per_key_mapped(set_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Counts per caller key, then keys mapped to logins: one row per key (not merged)."""
    return map_aliases(count_by_key(set_rows), aliases).select("login", "sets", "key")


def sets_per_login_merged(set_rows: DataFrame, aliases: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Counts per mapped login: old logins merged into current ones, one row per login.

    Counting per key first and merging after the mapping gives the same totals
    as mapping every row, with the join applied to aggregated rows only.
    """
    per_key = count_by_key(set_rows, by)
    mapped = map_aliases(per_key, aliases)
    return mapped.groupBy(*by, "login").agg(F.sum("sets").alias("sets"))
