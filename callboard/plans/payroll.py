"""Payroll timecard reports: blocks, validation, pay-type breakdown, file totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.functions import columns as C
from callboard.operators import timecard
from callboard.plans.jobs import feeds
from callboard.sources import sinks


def block_problems(lines: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """(source_file, block_no, problem) for each malformed block and problem found."""
    tagged = timecard.assign_blocks(lines).withColumn("_is_total", timecard.is_totals_line())
    detail = ((F.col("line_no") != F.col("block_start")) & F.col("c0").isNotNull()
              & (F.col("c0") != F.lit("Pay Type")))
    g = tagged.groupBy("source_file", "block_no").agg(
        F.sum(F.col("_is_total").cast("long")).alias("totals"),
        F.max(F.when(F.col("_is_total"), C.finite_number("c4"))).alias("paid"),
        F.min_by("c1", "line_no").alias("name_text"),
        F.sum(F.when(detail, C.finite_number("c4"))).alias("detail_paid"))
    problems = F.array(
        F.when(F.col("totals") == 0, F.lit("no_totals")),
        F.when(F.col("totals") > 1, F.lit("many_totals")),
        F.when(F.col("name_text").isNull() | ~F.col("name_text").contains(","), F.lit("no_comma")),
        F.when((F.col("totals") == 1)
               & (F.abs(F.col("paid") - F.coalesce(F.col("detail_paid"), F.lit(0.0))) > F.lit(tolerance)),
               F.lit("total_mismatch")))
    return (g.select("source_file", "block_no", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull()))


def pay_breakdown(lines: DataFrame) -> DataFrame:
    d = timecard.detail_lines(lines)
    nums = {name: C.finite_number(c) for name, c in
            (("reg", "c1"), ("ot1", "c2"), ("ot2", "c3"), ("paid", "c4"), ("unpaid", "c5"))}
    return d.groupBy("source_file", "block_no", F.col("c0").alias("pay_type")).agg(
        *[F.sum(v).alias(k) for k, v in nums.items()])


def paid_by_file(lines: DataFrame) -> DataFrame:
    b = timecard.blocks(lines)
    return b.groupBy("source_file").agg(F.count(F.lit(1)).alias("blocks"), F.sum("paid_hours").alias("paid_hours"))


# Jobs over a folder of feeds.

def timecard_blocks_job(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder, "timecard_lines")
    return timecard.blocks(f["timecard_lines"], f["nickname_map"]).drop("totals_lines")


def timecard_block_check_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the problem rows as a quarantine table and return them as written."""
    lines = feeds(spark, folder, "timecard_lines")["timecard_lines"]
    path = out or sinks.fresh_run_path(spark, "timecard_quarantine")
    sinks.write_table(block_problems(lines), path)
    return spark.read.parquet(path)


def timecard_pay_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    return pay_breakdown(feeds(spark, folder, "timecard_lines")["timecard_lines"])


def paid_hours_by_file_job(spark: SparkSession, folder: str) -> DataFrame:
    return paid_by_file(feeds(spark, folder, "timecard_lines")["timecard_lines"])
