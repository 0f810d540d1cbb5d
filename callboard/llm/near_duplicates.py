"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has eight bytes. Two fingerprints that differ in at most four bits differ in at
most four bytes, so at least four bytes agree at the same positions: that is the guaranteed
minimum of matches. The inverted index therefore has one posting list for every choice of four
positions and their bytes. Fingerprints that share a list have reached the minimum, those that
share none cannot be within the distance, and the bit distance of the rest is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.llm.tables import id_and_text, sorted_runs, utf8_values
from callboard.operators.graph import connected_components
from callboard.sources.sinks import stored

BYTES = 8
# Members of a posting list that one task compares; longer lists are cut into blocks.
LIST_MEMBERS = 20_000
# One in so many fingerprints is counted to find the long lists.
SAMPLED = 100


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a UTF-8 text over shingles of ``shingle_words`` words.

    A to Z are lower-cased and words are separated by ASCII white space. A text with fewer
    words is one shingle; a text without words, or null, has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(shingle_words, len(words))
    starts, ends = (ends - lengths)[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), 65536):
        shingles = map(joined.__getitem__, map(slice, starts[k : k + 65536], ends[k : k + 65536]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.dtype(">u8"))
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and its ``fingerprint`` as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t, shingle_words) for t in utf8_values(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _postings(prints: DataFrame, matches: int) -> DataFrame:
    """Each fingerprint once under every choice of ``matches`` byte positions."""
    choices = list(combinations(range(BYTES), matches))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            octets = np.ascontiguousarray(prints).view(np.uint8).reshape(-1, BYTES).astype(np.uint64)
            for k, choice in enumerate(choices):
                key = np.full(len(prints), k, np.uint64)
                for position in choice:
                    key = (key << np.uint64(8)) | octets[:, position]
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(prints)],
                                                 ["posting", "fingerprint"])

    return prints.mapInArrow(run, "posting long, fingerprint long")


def in_blocks(postings: DataFrame, sampled: DataFrame) -> DataFrame:
    """Spread the members of long posting lists over several lists, in which every two of them still meet.

    A long list is cut into blocks, and each two blocks make a list. ``sampled`` has the postings of one in
    ``SAMPLED`` fingerprints, which tells the long lists; which lists are cut has no effect on the links.
    """
    counts = stored(sampled.groupBy("posting").count().where(F.col("count") > 1), "posting-counts")
    # At most ten thousand lists are this long.
    long = max(LIST_MEMBERS // SAMPLED, (counts.agg(F.sum("count")).first()[0] or 0) // 10_000)
    blocks = counts.where(F.col("count") > long).select("posting", (F.ceil(F.col("count") / long) + 1).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own)
    lists = F.transform(others, lambda other: F.xxhash64("posting", F.least(own, other), F.greatest(own, other)))
    return postings.join(F.broadcast(blocks), "posting", "left").select(
        F.explode(F.when(F.col("blocks").isNull(), F.array("posting")).otherwise(lists)).alias("posting"), "fingerprint")


def spanning_links(values: np.ndarray, near) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join each group of connected members, one per member but the first.

    ``near(x, rest)`` marks the members of ``rest`` (row numbers) that are linked to ``x``. Every
    member is compared with all that are not reached yet, so no connection is lost, while the
    output stays smaller than the list.
    """
    rest = np.arange(len(values))
    while len(rest) > 1:
        front, rest = [int(rest[0])], rest[1:]
        while front and len(rest):
            x = front.pop()
            hit = near(x, rest)
            if hit.any():
                yield x, rest[hit]
                front.extend(rest[hit].tolist())
                rest = rest[~hit]


def similar_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``max_bits`` apart.

    Not every near pair is listed: within a posting list the links form a spanning forest, which
    connects the same fingerprints without a number of pairs that grows with the square of a
    group.
    """
    matches = BYTES - max_bits
    if not 1 <= matches < BYTES:
        raise ValueError("max_bits must lie between 1 and 7")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_runs(batches, "posting"):
            keys = table.column("posting").to_numpy()
            prints = table.column("fingerprint").to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            left, right = [], []
            for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
                members = prints[start : start + size]
                for x, hits in spanning_links(members, lambda x, rest: np.bitwise_count(members[rest] ^ members[x]) <= max_bits):
                    left.append(np.full(len(hits), members[x]))
                    right.append(members[hits])
            if left:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(side).view(np.int64)) for side in (left, right)], ["a", "b"])

    prints = prints.select("fingerprint").distinct()
    sample = prints.where(F.pmod(F.xxhash64("fingerprint", F.lit("sample")), F.lit(SAMPLED)) == 0)
    postings = in_blocks(_postings(prints, matches), _postings(sample, matches))
    return postings.repartition("posting").sortWithinPartitions("posting").mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id of the group, which for a document without near
    duplicates is its own. Null and empty texts share fingerprint zero and are grouped like any
    others. Repeated rows stay repeated. A null doc_id never names a group unless the group has
    no other. Equal fingerprints are collapsed to one before anything is compared, so a large
    group of copies costs one fingerprint.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(similar_fingerprints(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    member = classes.join(linked, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    member = stored(member, "fingerprint-groups")
    groups = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(groups, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
