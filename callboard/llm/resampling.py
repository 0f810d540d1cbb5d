"""Draw documents whose words are distributed like those of a target text.

Words and runs of words are hashed into buckets. A bucket that the target uses more than the corpus
has a gain above zero; a document's weight is its mean gain. Adding Gumbel noise to the weights and
taking the highest sums draws documents without replacement, each in proportion to its importance.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.llm.tables import id_and_text, utf8_values
from callboard.sources.sinks import stored

PIECE = 1 << 20
# Distinct features whose gain a task remembers.
KNOWN_FEATURES = 500_000
# A to Z become lower case, all other ASCII characters but letters and digits become spaces. The
# bytes of other characters stay, so they are parts of words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def features(text: bytes | None, most_words: int) -> Iterator[list[bytes] | list[int]]:
    """The runs of 1 to ``most_words`` words of a text, in lists: words as such, longer runs as their CRC-32.

    A long text is read in pieces that are cut between words. The CRC-32 of a run goes on from that of
    the run without its last word, so no run is ever put together.
    """
    text = (text or b"").translate(_WORD_BYTES)
    start, before = 0, []
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        words = text[start : end if end >= 0 else len(text)].split()
        start = end if end >= 0 else len(text)
        yield words
        if most_words > 1:
            words = before + words
            runs = list(map(crc32, words))
            for length in range(2, most_words + 1):
                runs = [crc32(word, crc32(b" ", run)) for run, word in zip(runs, words[length - 1 :])]
                # Runs that lie in the words of the piece before were counted there.
                yield runs[max(0, len(before) - length + 1) :]
            before = words[-(most_words - 1) :]


def feature_counts(docs: DataFrame, most_words: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket. One number per bucket reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            found: Counter = Counter()
            for text in utf8_values(batch.column("text")):
                for part in features(text, most_words):
                    found.update(part)
                if len(found) > KNOWN_FEATURES:
                    _add(total, found)
                    found = Counter()
            _add(total, found)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    texts = docs.select(docs[text_col].alias("text"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def _add(total: np.ndarray, found: Counter) -> None:
    for feature, n in found.items():
        total[(feature if isinstance(feature, int) else crc32(feature)) % len(total)] += n


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Per bucket, 1000 times the log of its share of the target over its share of the corpus, rounded down."""
    n, of_corpus, of_target = len(corpus), float(corpus.sum()), float(target.sum())
    return [math.floor(1000 * math.log((t + 1) * (of_corpus + n) / ((s + 1) * (of_target + n))))
            for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())]


def gumbel_noise(key: str, seed: int) -> int:
    """1000 times a standard Gumbel draw, rounded down, that seed and key decide."""
    h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


class _Gains(dict):
    """The gain of each feature, looked up once per feature."""

    def __init__(self, gains: list[int]):
        super().__init__()
        self.gains = gains

    def __missing__(self, feature: bytes | int) -> int:
        gain = self.gains[(feature if isinstance(feature, int) else crc32(feature)) % len(self.gains)]
        if len(self) < KNOWN_FEATURES:
            self[feature] = gain
        return gain


def ranked(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with ``rank`` (from 1) in the given order over the whole table.

    Spark sorts by ranges of values, the rows of each task are numbered on their own, and the sizes of
    the tasks before are added. No task has more than its range, however many rows share a value.
    """
    number = F.monotonically_increasing_id()  # the task's number in the upper bits, the row's in the lower 33
    placed = stored(rows.orderBy(*order).withColumn("__at", number), "ranked")
    part = F.shiftright("__at", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")  # one row per task
    starts = sizes.select("__part", before.alias("__before"))
    return placed.join(F.broadcast(starts), part == F.col("__part")).select(
        *rows.columns, (F.col("__before") + F.col("__at").bitwiseAND((1 << 33) - 1) + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, most_words: int = 1,
             buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, to resemble the target texts.

    One row per input row: ``doc_id``, ``n_features``, ``weight`` (the mean gain of its features, in
    thousandths, rounded down), ``score`` (the weight with the draw's noise) and ``rank``, from 1 by
    falling score, then by doc_id; null if the document isn't drawn. Features are runs of 1 to
    ``most_words`` words, repeats included. Null and empty texts have no features, weight 0 and are
    never drawn. The seed and the doc_id decide the noise, so a new run draws the same documents;
    repeated rows share their noise, and rows without a doc_id share that of an empty one.
    """
    gains = bucket_gains(feature_counts(docs, most_words, buckets, text_col), feature_counts(target, most_words, buckets, target_text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Gains(gains)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column("key").to_pylist(), utf8_values(batch.column("text"))):
                words = n = total = 0
                for k, part in enumerate(features(text, most_words)):
                    words += len(part) if k % most_words == 0 else 0
                    n += len(part)
                    total += sum(map(known.__getitem__, part))
                weight = total // n if n else 0
                rows.append((words, n, weight, weight + gumbel_noise(key or "", seed)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T.copy()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                             ["doc_id", "words", "n_features", "weight", "score"])

    rows = id_and_text(docs, id_col, text_col).withColumn("key", F.col("doc_id").cast("string"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = stored(rows.mapInArrow(run, f"doc_id {kind}, words long, n_features long, weight long, score long"), "importance")
    long_enough = F.col("words") >= least_words
    drawn = percent * scored.where(long_enough).count() // 100
    order = ranked(scored.where(long_enough), F.desc("score"), F.asc_nulls_last("doc_id"), "n_features", "weight")
    order = order.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return order.union(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))).drop("words")
