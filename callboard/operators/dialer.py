"""Operators on the wide dialer exports (dial counts and contact counts).

A measure is a numeric count column other than the identity columns. The
dialer leaves a count blank when it is zero, so nulls add nothing; a column
that is blank in every row therefore adds nothing either, which lets the row
totals use every numeric column without first profiling the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from callboard.functions import columns as C
from callboard.functions.params import IDENTITY_COLUMNS


def candidate_measures(df: DataFrame, identity: tuple[str, ...] = IDENTITY_COLUMNS) -> list[str]:
    """Numeric columns other than the identity columns, in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in identity]


def row_total(df: DataFrame, measures: list[str] | None = None) -> F.Column:
    """Sum of the row's measures with nulls as 0; a row with every measure null gives 0.

    The sum is a long, or a double if a measure holds fractions.
    """
    measures = candidate_measures(df) if measures is None else measures
    if not measures:
        return F.lit(0).cast("long")
    kinds = ["long" if isinstance(df.schema[m].dataType, IntegralType) else "double" for m in measures]
    terms = [F.coalesce(F.col(f"`{m}`").cast(kind), F.lit(0).cast(kind)) for m, kind in zip(measures, kinds)]
    return reduce(lambda a, b: a + b, terms)


def long_counts(df: DataFrame, ids: list[str], measures: list[str] | None = None,
                name: str = "disposition", value: str = "calls") -> DataFrame:
    """Unpivot the measures into (ids..., disposition, calls), keeping non-null values only.

    A column with no value in any row yields no row, so the result covers the
    measures exactly. The unpivot is a per-row expansion with no shuffle.
    """
    measures = candidate_measures(df) if measures is None else measures
    if not measures:
        schema = ", ".join([f"`{i}` {df.schema[i].dataType.simpleString()}" for i in ids]
                           + [f"{name} string", f"{value} bigint"])
        return df.sparkSession.createDataFrame([], schema)
    typed = df.select(*ids, *[F.col(f"`{m}`").cast("long").alias(m) for m in measures])
    return (typed.unpivot(ids, measures, name, value)
            .where(F.col(value).isNotNull()))


def measure_names(df: DataFrame, feed: str) -> DataFrame:
    """One row per measure of the table that holds a value somewhere: (feed, column_name)."""
    measures = candidate_measures(df)
    if not measures:
        return df.sparkSession.createDataFrame([], "feed string, column_name string")
    present = df.agg(*[F.max(F.col(f"`{m}`").isNotNull()).alias(m) for m in measures])
    rows = present.unpivot([], measures, "column_name", "present").where("present")
    return rows.select(F.lit(feed).alias("feed"), "column_name")


def with_login_total(df: DataFrame, total_name: str) -> DataFrame:
    """Each export row with its login (email before '@', case kept) and its measure total."""
    return df.withColumn("login", C.email_login("email")).withColumn(total_name, row_total(df))
