"""Approximate summaries: distinct callers, calling-hour quantiles, heavy hitters.

Each is a single aggregation whose partial state is small and mergeable
(a HyperLogLog++ sketch, a quantile summary, a per-key count), so they cost
one pass over the data and a shuffle of sketch-sized rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.functions import columns as C
from callboard.functions.params import REPORT_PERIOD, Period
from callboard.operators import calls
from callboard.plans import scorecard as S
from callboard.plans.jobs import feeds


def distinct_callers_by_day(call_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = call_log.select("called_at", "caller").where(F.col("called_at").isNotNull())
    return rows.groupBy(F.to_date("called_at").alias("call_date")).agg(
        F.approx_count_distinct(C.caller_key("caller"), rsd).cast("double").alias("approx_callers"))


def hours_quantiles(hours: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Quantiles of calling hours from a mergeable quantile summary, with no global sort.

    The rank error is at most 1/accuracy of the row count.
    """
    q = F.percentile_approx("calling_hours", list(probs), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probs]
    return hours.agg(q.alias("_q")).select(*[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def top_callers(call_log: DataFrame, period: Period, share: float = 0.0075) -> DataFrame:
    """Caller keys holding at least ``share`` of the period's set rows, with their counts.

    Counts per key are combined map-side, so a key holding a large share of
    all rows costs no more than any other; the total is a scalar subquery
    over the same per-key counts.
    """
    per_key = calls.count_by_key(calls.period_set_rows(call_log.select("called_at", "caller", "bonus"), period))
    total = per_key.select(F.sum("sets")).scalar()
    return (per_key.where(F.col("sets") >= total * F.lit(share))
            .select(F.col("key").alias("caller_key"), F.col("sets").cast("double").alias("approx_sets")))


def approx_distinct_callers_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_callers_by_day(feeds(spark, folder, "call_log")["call_log"])


def approx_calling_hours_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return hours_quantiles(S.agent_calling_hours(feeds(spark, folder, "agent_states")["agent_states"]))


def approx_top_callers_job(spark: SparkSession, folder: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return top_callers(feeds(spark, folder, "call_log")["call_log"], period)
