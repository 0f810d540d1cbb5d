"""Shards on a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

from bisect import bisect_left

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 16


def ring_points(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """The virtual nodes as (cell, shard), clockwise. A shard's nodes don't depend on the others."""
    return sorted((xxhash.xxh64_intdigest(f"{shard}/{node}") % CELLS, shard)
                  for shard in range(shards) for node in range(virtual_nodes))


def allot(counts: dict[int, int], shards: int, virtual_nodes: int) -> list[tuple[int, int, int, int, int]]:
    """Share out the ring's cells: (cell, first, end, shard, first slot) for runs of a cell's rows.

    ``counts`` has the rows of each cell. Every shard first takes the rows whose next virtual
    node is its own, up to its capacity. Rows that don't fit then go on clockwise to the next
    node whose shard has room. Capacities differ by at most one row and add up to all rows.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    out: list[tuple[int, int, int, int, int]] = []

    def give(cell: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard] - filled[shard])
        if taken:
            out.append((cell, first, first + taken, shard, filled[shard]))
            filled[shard] += taken
        return first + taken

    points = ring_points(shards, virtual_nodes)
    beyond = []
    for cell in sorted(counts):
        home = points[bisect_left(points, (cell, -1)) % len(points)][1]
        rest = give(cell, 0, counts[cell], home)
        if rest < counts[cell]:
            beyond.append((cell, rest))
    for cell, first in beyond:
        while first < counts[cell]:
            shard = points[bisect_left(points, (cell, -1)) % len(points)][1]
            first = give(cell, first, counts[cell], shard)
            if filled[shard] == room[shard]:
                points = [p for p in points if p[1] != shard]
    return out


def assign_shards(rows: DataFrame, key_col: str, shards: int, virtual_nodes: int = 128) -> DataFrame:
    """``rows`` with two more columns: ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, no gaps).

    Shard sizes differ by at most one row. A key's place on the ring depends on the key alone, so
    after a change of the number of shards or of the rows most keys keep their shard. All columns
    are kept, and ``rows`` must not have ``shard`` or ``slot``. Repeated keys lie side by side and
    may be split over shards; null is a key like any other. Only the rows per cell of the ring, at
    most 65,536 numbers, go to the driver.
    """
    place = F.xxhash64(F.col(key_col))
    placed = rows.withColumn("__cell", F.pmod(place, F.lit(CELLS)).cast("int"))
    counts = {r["__cell"]: r["count"] for r in placed.groupBy("__cell").count().collect()}
    runs = rows.sparkSession.createDataFrame(
        allot(counts, shards, virtual_nodes), "__cell int, __first long, __end long, shard int, __slot long")
    rank = F.row_number().over(Window.partitionBy("__cell").orderBy(place, key_col)) - 1
    ranked = placed.withColumn("__rank", rank)
    held = (F.col("__rank") >= F.col("__first")) & (F.col("__rank") < F.col("__end"))
    joined = ranked.join(F.broadcast(runs), (ranked["__cell"] == runs["__cell"]) & held)
    return joined.select(*[ranked[c] for c in rows.columns], "shard", (F.col("__slot") + F.col("__rank") - F.col("__first")).alias("slot"))
