"""Resolving chains of old logins to the current login."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.plans.jobs import feeds


def resolve_chains(aliases: DataFrame) -> DataFrame:
    """(alias, final, steps): follow alias -> canonical links to a login that is no alias.

    Pointer jumping: each round joins every walk with the walk that starts
    where it stands, doubling the links covered, so a chain of n links needs
    about log2(n) rounds. A walk that never leaves the aliases is a cycle and
    gets null final and steps. Lineage is cut every round by a checkpoint in
    the session's checkpoint folder.
    """
    links = aliases.select("alias", "canonical").distinct()
    walk = links.select("alias", F.col("canonical").alias("at"), F.lit(1).cast("long").alias("steps"),
                        F.lit(False).alias("done"))
    n = links.count()
    while True:
        nxt = walk.select(F.col("alias").alias("_a"), F.col("at").alias("_at"), F.col("steps").alias("_s"),
                          F.col("done").alias("_d"))
        j = walk.join(nxt, walk["at"] == nxt["_a"], "left")
        # A walk whose position is no alias is finished; otherwise jump along the next walk.
        walk = j.select(
            "alias",
            F.when(F.col("_a").isNull(), F.col("at")).otherwise(F.col("_at")).alias("at"),
            F.when(F.col("_a").isNull(), F.col("steps")).otherwise(F.col("steps") + F.col("_s")).alias("steps"),
            F.col("_a").isNull().alias("done")).checkpoint()
        # A walk longer than the number of links has gone round a cycle.
        if not walk.agg(F.count_if(~F.col("done") & (F.col("steps") <= n))).first()[0]:
            break
    finished = F.col("done") & (F.col("steps") <= n)
    return walk.select("alias", F.when(finished, F.col("at")).alias("final"),
                       F.when(finished, F.col("steps")).alias("steps"))


def resolve_alias_chains_job(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_chains(feeds(spark, folder, "login_aliases")["login_aliases"])
