"""Nearest neighbours by inner product, through cross-polytope hashing.

Each hash table turns the unit vectors by a fast pseudo-random rotation (random signs, then a
Hadamard transform, three times) and assigns them to the nearest signed axis. A query looks into
the buckets of several near axes in every table, and what it meets there is ranked by the exact
inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.sources.sinks import stored


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Walsh-Hadamard transform of each row; the width is a power of two."""
    rows, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(rows, width // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        half *= 2
    return x / np.sqrt(width)


def signed_axes(vectors: np.ndarray, table: int, axes: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector in one table, nearest first."""
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, vectors.shape[1]))
    for sign in signs:
        vectors = hadamard(vectors * sign)
    turned = vectors[:, :axes]
    scores = np.concatenate([turned, -turned], axis=1)
    if probes == 1:
        return scores.argmax(axis=1)[:, None]
    return np.argsort(-scores, axis=1, kind="stable")[:, :probes]


def _rows(column: pa.Array, width: int, kind: type) -> np.ndarray:
    """Vectors stored as bytes, as a matrix of doubles padded with zeros."""
    out = np.zeros((len(column), width))
    for row, raw in enumerate(column.to_pylist()):
        values = np.frombuffer(raw, kind)
        out[row, : len(values)] = values
    return out


def _best(queries: pa.Table, candidates: pa.Table, width: int, kind: type, k: int) -> pa.Table:
    """For each query the ``k`` best candidates, ties to the smaller id."""
    out_query, out_id, out_score = [], [], []
    query_ids, ids = queries.column("vec_id").to_numpy(), candidates.column("vec_id").to_numpy()
    if len(query_ids) and len(ids):
        wanted = _rows(queries.column("vector"), width, kind)
        others = _rows(candidates.column("vector"), width, kind)
        keep = min(k + 1, len(ids))  # one more, for the query itself may be among them
        for start in range(0, len(wanted), 256):
            scores = wanted[start : start + 256] @ others.T
            least = np.partition(scores, len(ids) - keep, axis=1)[:, len(ids) - keep]
            slack = 1e-9 * (1 + np.abs(least))  # ties may differ by rounding in the product
            for row in range(len(scores)):
                near = np.flatnonzero(scores[row] >= least[row] - slack[row])
                near = near[ids[near] != query_ids[start + row]]
                exact = (others[near] * wanted[start + row]).sum(axis=1)
                order = np.lexsort((ids[near], -exact))[:k]
                out_query.append(np.full(len(order), query_ids[start + row]))
                out_id.append(ids[near][order])
                out_score.append(exact[order])
    columns = [np.concatenate(x) if x else np.zeros(0, t)
               for x, t in ((out_query, np.int64), (out_id, np.int64), (out_score, np.float64))]
    return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, tables: int = 8, probes: int = 16,
                       block_rows: int = 20_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that meets ``is_query``.

    Returns ``query_id``, ``rank`` (from 1, nearest first, ties to the smaller id), ``vec_id`` and
    ``score``, the inner product in double precision. A query is never its own neighbour. Vectors
    that are null, empty, zero or hold null or non-finite components take no part; shorter
    vectors count as padded with zeros, and of rows with equal ids only one takes part. If vectors differ in length,
    one more component evens them out before hashing, which keeps the order of the inner products.
    The share of true neighbours found rises with ``tables`` and ``probes``. A query that meets
    fewer than ``k`` vectors in its buckets is compared with all.

    Buckets with more than ``block_rows`` rows, as many copies of one vector make, are split into
    blocks, and each block of queries meets each block of candidates in a task of its own.
    """
    single = vectors.schema[vector_col].dataType.elementType.simpleString() == "float"
    kind = np.float32 if single else np.float64
    x = F.col("embedding")
    usable = (F.size(x) > 0) & F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v)) & F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"), is_query.alias("is_query"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False))).dropDuplicates(["vec_id"])
    rows = stored(rows, "vectors")
    size, total, longest = rows.agg(
        F.max(F.size(x)), F.count("*"),
        F.max(F.aggregate(x, F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))).first()
    width = 1 << int(size or 1).bit_length()  # room for the evening component
    axes = width // 2
    near_axes = min(probes, 2 * axes)

    def bucketed(want_queries: bool, blocks: dict[int, tuple[int, int]] | None):
        """Each row once per bucket it belongs to, or looks into, and per block it must meet."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column = batch.column("embedding")
                ids = batch.column("vec_id").to_numpy()
                flat, ends = column.flatten().to_numpy().astype(kind), np.cumsum(pa.compute.list_value_length(column).to_numpy())
                raw = [part.tobytes() for part in np.split(flat, ends[:-1])]
                values = _rows(pa.array(raw, pa.binary()), width, kind)
                norms = (values**2).sum(axis=1)
                if want_queries:
                    values = values / np.sqrt(norms)[:, None]
                else:
                    values[:, -1] = np.sqrt(np.maximum(longest - norms, 0))
                for table in range(tables):
                    hits = signed_axes(values, table, axes, near_axes if want_queries else 1) + table * 2 * axes
                    buckets, own = hits.ravel(), np.repeat(np.arange(len(ids)), hits.shape[1])
                    if blocks is None:
                        yield pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int64))], ["bucket"])
                        continue
                    parts = np.array([blocks.get(b, (1, 1)) for b in buckets.tolist()]).reshape(-1, 2)
                    mine, others = (parts[:, 1], parts[:, 0]) if want_queries else (parts[:, 0], parts[:, 1])
                    row = np.repeat(np.arange(len(own)), others)
                    other = np.arange(len(row)) - np.repeat(np.cumsum(others) - others, others)
                    block = ids[own][row] // 20 % mine[row]
                    pair = (other, block) if want_queries else (block, other)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(buckets[row].astype(np.int64)), pa.array(pair[0].astype(np.int64)), pa.array(pair[1].astype(np.int64)),
                         pa.array(ids[own][row]), pa.array(raw, pa.binary()).take(pa.array(own[row]))],
                        ["bucket", "block", "query_block", "vec_id", "vector"])

        source = rows.where("is_query") if want_queries else rows
        kept = "bucket long" if blocks is None else "bucket long, block long, query_block long, vec_id long, vector binary"
        return source.select("vec_id", "embedding").mapInArrow(run, kept)

    # A number per bucket and side: tables x signed axes at most, whatever the number of vectors.
    counts = bucketed(False, None).withColumn("q", F.lit(0)).union(bucketed(True, None).withColumn("q", F.lit(1)))
    sizes = counts.groupBy("bucket").agg(F.count(F.when(F.col("q") == 0, 1)), F.count(F.when(F.col("q") == 1, 1))).collect()
    blocks = {b: (-(-max(n, 1) // block_rows), -(-max(q, 1) // block_rows)) for b, n, q in sizes if max(n, q) > block_rows}

    def meet(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _best(queries, candidates, width, kind, k)

    result = "query_id long, vec_id long, score double"
    keys = ["bucket", "block", "query_block"]
    found = bucketed(True, blocks).groupBy(*keys).cogroup(bucketed(False, blocks).groupBy(*keys)).applyInArrow(meet, result)
    found = stored(_ranked(found.distinct(), k), "neighbours")

    reached = found.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= min(k, total - 1))
    short = rows.where("is_query").join(reached, F.col("vec_id") == F.col("query_id"), "left_anti")
    if short.isEmpty():
        return found
    as_bytes = _as_bytes(kind)
    shares = -(-total // block_rows)
    every = rows.select("vec_id", "embedding").mapInArrow(as_bytes, "vec_id long, vector binary").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(shares)))
    asking = short.select("vec_id", "embedding").mapInArrow(as_bytes, "vec_id long, vector binary").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).cast("long"))
    rest = asking.groupBy("block").cogroup(every.groupBy("block")).applyInArrow(meet, result)
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").union(_ranked(rest, k))


def _as_bytes(kind: type):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [np.asarray(v, kind).tobytes() for v in batch.column("embedding").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(raw, pa.binary())], ["vec_id", "vector"])

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
