"""Operators on the printed payroll timecard.

The timecard arrives as lines (source_file, line_no, c0..c5). An employee
block starts at a line whose c0 holds the marker 'ID:' and runs to the line
before the next marker. Lines have an order only within their file, so the
block of a line is an as-of lookup: the last marker at or before it.

To keep every task bounded however large one file is, lines are cut into
buckets of consecutive line numbers. A window inside each bucket finds the
last marker so far; a second, much smaller window over the per-bucket
summaries carries the last marker (and the count of markers) of all earlier
buckets into the next. No task ever holds more than one bucket of lines or
the bucket summaries of one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.functions import columns as C
from callboard.functions.params import TIMECARD_BLOCK_MARKER

CELLS = ("c0", "c1", "c2", "c3", "c4", "c5")

# Lines per bucket of the block assignment.
DEFAULT_BUCKET_LINES = 1 << 16


def is_marker(marker: str = TIMECARD_BLOCK_MARKER) -> Column:
    return F.coalesce(F.col("c0").contains(marker), F.lit(False))


def is_totals_line() -> Column:
    """A line with a blank among c0-c5 whose c4 reads as a finite number."""
    any_null = None
    for c in CELLS:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    return any_null & C.finite_number("c4").isNotNull()


def assign_blocks(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES,
                  marker: str = TIMECARD_BLOCK_MARKER) -> DataFrame:
    """Add block_no (from 1 within the file) and block_start (its marker's line_no).

    Lines before a file's first marker belong to no block and are dropped.
    """
    bucket = F.floor(F.col("line_no") / F.lit(bucket_lines)).cast("long")
    tagged = (lines.withColumn("_bucket", bucket)
              .withColumn("_start", F.when(is_marker(marker), F.col("line_no"))))
    in_bucket = (Window.partitionBy("source_file", "_bucket").orderBy("line_no")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tagged = (tagged.withColumn("_last_start", F.max("_start").over(in_bucket))
              .withColumn("_starts_so_far", F.count("_start").over(in_bucket)))

    summary = tagged.groupBy("source_file", "_bucket").agg(
        F.max("_start").alias("_bucket_last"), F.count("_start").alias("_bucket_starts"))
    earlier = (Window.partitionBy("source_file").orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(
        "source_file", "_bucket",
        F.max("_bucket_last").over(earlier).alias("_carry_start"),
        F.coalesce(F.sum("_bucket_starts").over(earlier), F.lit(0)).cast("long").alias("_carry_count"))

    out = (tagged.join(carry, ["source_file", "_bucket"], "left")
           .withColumn("block_start", F.coalesce("_last_start", "_carry_start"))
           .withColumn("block_no", (F.col("_carry_count") + F.col("_starts_so_far")).cast("long"))
           .where(F.col("block_start").isNotNull()))
    return out.drop("_bucket", "_start", "_last_start", "_starts_so_far", "_carry_start", "_carry_count")


def blocks(lines: DataFrame, nicknames: DataFrame | None = None, check_totals: bool = True,
           bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """One row per employee block.

    Columns: source_file, block_no, employee_id, name_text, first_name,
    last_initial, display_name, paid_hours, totals_lines. With
    ``check_totals`` reading paid_hours fails the job for a block with no
    totals line or with more than one.
    """
    tagged = assign_blocks(lines, bucket_lines).withColumn("_is_total", is_totals_line())
    per_block = tagged.groupBy("source_file", "block_no").agg(
        F.min_by("c0", "line_no").alias("_c0"),
        F.min_by("c1", "line_no").alias("name_text"),
        F.sum(F.col("_is_total").cast("long")).alias("totals_lines"),
        F.max(F.when(F.col("_is_total"), C.finite_number("c4"))).alias("_paid"),
    )
    employee_id = F.regexp_replace(
        F.substr(F.col("_c0"), F.instr(F.col("_c0"), TIMECARD_BLOCK_MARKER) + F.lit(len(TIMECARD_BLOCK_MARKER))),
        r"^\s+|\s+$", "")
    paid = F.col("_paid")
    if check_totals:
        problem = F.concat(F.lit("timecard block "), F.col("source_file"), F.lit(" #"),
                           F.col("block_no").cast("string"), F.lit(" has "),
                           F.col("totals_lines").cast("string"), F.lit(" totals lines, expected 1"))
        paid = F.when(F.col("totals_lines") == 1, paid).otherwise(F.raise_error(problem).cast("double"))
    out = per_block.select(
        "source_file", "block_no", employee_id.alias("employee_id"), "name_text",
        C.payroll_first_name("name_text").alias("_first"),
        C.payroll_initial("name_text").alias("_initial"),
        paid.alias("paid_hours"), "totals_lines")
    if nicknames is not None:
        nick = nicknames.select(F.col("alias").alias("_nick"), F.col("canonical").alias("_formal"))
        out = out.join(nick, out["_first"] == nick["_nick"], "left")
        first = F.coalesce(F.col("_formal"), F.col("_first"))
    else:
        first = F.col("_first")
    first = F.when(F.col("_first").isNotNull(), first)
    initial = F.when(F.col("_first").isNotNull(), F.col("_initial"))
    return out.select(
        "source_file", "block_no", "employee_id", "name_text",
        first.alias("first_name"), initial.alias("last_initial"),
        F.concat(first, F.lit(" "), initial).alias("display_name"),
        "paid_hours", "totals_lines")


def detail_lines(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Lines of each block after its first, with a non-blank c0 other than the titles."""
    tagged = assign_blocks(lines, bucket_lines)
    return tagged.where((F.col("line_no") != F.col("block_start")) & F.col("c0").isNotNull()
                        & (F.col("c0") != F.lit("Pay Type")))
