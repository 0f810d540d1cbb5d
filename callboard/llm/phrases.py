"""Phrases whose words stand together more often than chance would have it, per language.

Runs of words are counted in counting quotient filters. A run is packed into one number from the ids
of its words, and an invertible permutation spreads these numbers evenly. The upper bits, the quotient,
name a block of the filter; the rest, the remainder, is kept whole, so no two runs are ever confused.
Every task sorts its own filter, and the blocks of all tasks are merged by adding the counts of equal
remainders.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.llm.tables import sorted_runs, utf8_values
from callboard.sources.sinks import stored

PIECE = 1 << 20
# Words, and distinct words, that a task holds before it hands on its counts.
HELD_WORDS = 4_000_000
KNOWN_WORDS = 1_000_000
# Runs that a block of the merged filters is sized for.
BLOCK_RUNS = 1 << 20
# Multipliers of the permutation; any odd numbers do.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

BREAK = b"."
# A to Z become lower case, and the marks and line breaks that end a piece of text become full stops.
_PIECE_BYTES = bytes(46 if chr(b) in ".,;:!?\n\x0b\x0c\r" else b for b in range(256)).lower()


def words_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text, in lists, with ``BREAK`` wherever a piece ends. Long texts are cut between words."""
    text = (text or b"").translate(_PIECE_BYTES)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = end if end >= 0 else len(text)
        yield text[start:end].replace(BREAK, b" . ").split()
        start = end


def permute(keys: np.ndarray, width: int) -> np.ndarray:
    """Shuffle the numbers of ``width`` bits among themselves."""
    mask, half = np.uint64((1 << width) - 1), np.uint64(width // 2 + 1)
    for m in MULTIPLIERS:
        keys = keys * np.uint64(m) & mask
        keys = keys ^ (keys >> half)
    return keys


def restore(keys: np.ndarray, width: int) -> np.ndarray:
    """The numbers that ``permute`` turned into ``keys``."""
    mask, half = np.uint64((1 << width) - 1), np.uint64(width // 2 + 1)
    for m in reversed(MULTIPLIERS):
        keys = keys ^ (keys >> half)  # the shift is over half the width, so once more undoes it
        keys = keys * np.uint64(pow(m, -1, 1 << width)) & mask
    return keys


def packed_runs(ids: np.ndarray, most_words: int, bits: int) -> np.ndarray:
    """Every run of 2 to ``most_words`` words without a zero, as one number of ``bits`` bits per word."""
    found, runs = [], ids.astype(np.uint64)
    for length in range(2, most_words + 1):
        last = ids[length - 1 :].astype(np.uint64)
        runs = np.where((runs[: len(last)] > 0) & (last > 0), runs[: len(last)] << np.uint64(bits) | last, np.uint64(0))
        found.append(runs[runs > 0])
    return np.concatenate(found)


def _planes(values: np.ndarray) -> bytes:
    """Numbers with their first bytes first, then all second bytes and so on, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _from_planes(raw: bytes, kind) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``n``: how often each word occurs; all words of a language together where ``word`` is null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, own in found.items():
                own.pop(BREAK, None)
                total = sum(own.values())
                if total:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * (len(own) + 1)), pa.array([None, *own], pa.binary()).cast(pa.string()), pa.array([total, *own.values()])],
                        ["lang", "word", "n"])
            found.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), utf8_values(batch.column("text"))):
                for words in words_of(text):
                    found.setdefault(lang, Counter()).update(words)
            if sum(map(len, found.values())) > KNOWN_WORDS:
                yield from counted()
        yield from counted()

    return texts.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _filters(texts: DataFrame, words: list[str], most_words: int, bits: int, quotient_bits: int) -> DataFrame:
    """The filter blocks of every task: ``lang``, ``block``, ``remainders`` (sorted) and ``counts``."""
    width = most_words * bits
    rest = np.uint64(width - quotient_bits)
    known = pa.array(words, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = dict(zip(utf8_values(known), range(1, len(known) + 1)))
        held: dict[str, list[np.ndarray]] = {}
        size = 0

        def counted(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal size
            size = 0
            for lang, parts in held.items():
                own = np.concatenate(parts)
                # A run may go on in the next piece of its text, so the rest after the last break waits.
                end = len(own) if last else len(own) - int(np.argmax(own[::-1] == 0)) if (own == 0).any() else 0
                held[lang] = [own[end:]]
                size += len(own) - end
                keys, counts = np.unique(permute(packed_runs(own[:end], most_words, bits), width), return_counts=True)
                if not len(keys):
                    continue
                blocks = keys >> rest
                starts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]])
                ends = np.r_[starts[1:], len(keys)]
                remainders = keys & np.uint64((1 << int(rest)) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(starts)), pa.array(blocks[starts].astype(np.int64)),
                     pa.array([_planes(remainders[a:b]) for a, b in zip(starts, ends)], pa.binary()),
                     pa.array([_planes(counts[a:b].astype(np.uint32)) for a, b in zip(starts, ends)], pa.binary())],
                    ["lang", "block", "remainders", "counts"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), utf8_values(batch.column("text"))):
                parts = held.setdefault(lang, [])
                for words in words_of(text):
                    parts.append(np.fromiter(map(ids.get, words, repeat(0)), np.int32, len(words)))
                    size += len(words)
                parts.append(np.zeros(1, np.int32))
                if size > HELD_WORDS:
                    yield from counted(False)
        yield from counted(True)

    return texts.mapInArrow(run, "lang string, block long, remainders binary, counts binary")


def _merged(filters: DataFrame, words: list[str], most_words: int, bits: int, quotient_bits: int, least: int) -> DataFrame:
    """Runs that occur ``least`` times over all filters: ``lang``, ``phrase``, ``n``."""
    width = most_words * bits
    rest = np.uint64(width - quotient_bits)
    known = pa.array(["", *words], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_runs(batches, "block"):
            groups: dict[tuple[int, str], list[int]] = {}
            for row, key in enumerate(zip(table.column("block").to_pylist(), table.column("lang").to_pylist())):
                groups.setdefault(key, []).append(row)
            remainders, counts = table.column("remainders"), table.column("counts")
            for (block, lang), rows in groups.items():
                keys = np.concatenate([_from_planes(remainders[r].as_py(), np.uint64) for r in rows])
                found = np.concatenate([_from_planes(counts[r].as_py(), np.uint32) for r in rows]).astype(np.int64)
                order = np.argsort(keys, kind="stable")  # merges the runs that are sorted already
                keys, found = keys[order], found[order]
                starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
                total = np.add.reduceat(found, starts)
                keys, total = keys[starts][total >= least], total[total >= least]
                if not len(keys):
                    continue
                keys = restore(keys | np.uint64(block) << rest, width)
                own = [(keys >> np.uint64(bits * k) & np.uint64((1 << bits) - 1)).astype(np.int64) for k in range(most_words - 1, -1, -1)]
                phrases = [" ".join(filter(None, x)) for x in zip(*(known.take(pa.array(i)).to_pylist() for i in own))]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(phrases), pa.array(total)], ["lang", "phrase", "n"])

    return filters.repartition("block", "lang").sortWithinPartitions("block").mapInArrow(run, "lang string, phrase string, n long")


def _other_runs(texts: DataFrame, words: list[str], most_words: int, least: int) -> DataFrame:
    """Frequent runs with a word that is not among ``words``, counted as text."""
    known = pa.array(words, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = set(utf8_values(known))
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in found]), pa.array([b" ".join(k[1]) for k in found], pa.binary()).cast(pa.string()),
                 pa.array(list(found.values()), pa.int64())], ["lang", "phrase", "n"])
            found.clear()
            return rows

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), utf8_values(batch.column("text"))):
                before: list[bytes] = []
                for words in words_of(text):
                    words = before + words
                    for length in range(2, most_words + 1):
                        for at in range(max(0, len(before) - length + 1), len(words) - length + 1):
                            own = tuple(words[at : at + length])
                            if BREAK not in own and not ids.issuperset(own):
                                found[lang, own] += 1
                    before = words[-(most_words - 1) :]
                if len(found) > KNOWN_WORDS:
                    yield counted()
        yield counted()

    return texts.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _inner_runs(phrase: str) -> Column:
    """All runs of two or more words inside a phrase, shorter than it."""
    return F.expr(f"""flatten(transform(filter(sequence(1, size(split({phrase}, ' '))), n -> n > 1 and n < size(split({phrase}, ' '))),
        n -> transform(sequence(1, size(split({phrase}, ' ')) - n + 1), i -> array_join(slice(split({phrase}, ' '), i, n), ' '))))""")


def collocations(docs: DataFrame, most_words: int = 3, least: int = 10, absorbed_percent: int = 50, top: int = 2_000,
                 dictionary_words: int = 500_000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Phrases are runs of 2 to ``most_words`` words between punctuation marks and line breaks that occur
    ``least`` times. Of the cuts of a phrase into two parts, the one with the lowest score counts: a
    million times ``a``² / (``l`` ``r``), rounded down, for the occurrences of the phrase and of its parts.
    ``n`` is the number of words of the language. A phrase inside a longer one that accounts for
    ``absorbed_percent`` of its occurrences is left out.

    Documents without a language are of language ``und``; null and empty texts have no phrases, and
    repeated rows count as often as they occur. Tasks know the ``dictionary_words`` most frequent words by
    number. If more words than that are frequent enough for a phrase, runs with one of the others are
    counted as text: more slowly, but none is lost. Numbers of occurrences may have 16 digits.
    """
    bits = 63 // most_words
    texts = docs.select(F.coalesce(docs[lang_col], F.lit("und")).alias("lang"), docs[text_col].alias("text")).where("text is not null")
    counted = stored(word_counts(texts).where(F.col("word").isNull() | (F.col("n") >= least)), "word-counts")
    totals, single = counted.where("word is null").select("lang", "n"), counted.where("word is not null")
    room = min(dictionary_words, (1 << bits) - 1)
    ranked = single.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(room + 1).select("word").toArrow()
    words = ranked.slice(0, room).column("word").to_pylist()
    runs = (totals.agg(F.sum("n")).first()[0] or 0) * (most_words - 1)
    quotient_bits = max(8, (runs // BLOCK_RUNS).bit_length())

    frequent = _merged(_filters(texts, words, most_words, bits, quotient_bits), words, most_words, bits, quotient_bits, least)
    if ranked.num_rows > room:
        frequent = frequent.union(_other_runs(texts, words, most_words, least))
    frequent = stored(frequent, "frequent-phrases")

    parts = single.withColumnRenamed("word", "phrase").union(frequent)
    length = F.size(F.split("phrase", " "))
    cuts = frequent.withColumn("k", F.explode(F.sequence(F.lit(1), length - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
        F.expr("substring_index(phrase, ' ', k - size(split(phrase, ' ')))").alias("right"))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * exact["a"] * exact["a"], exact["l"] * exact["r"])
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = frequent.select("lang", F.explode(_inner_runs("phrase")).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = best.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a"))).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(256)).alias("part"))
    # The best of each part of a language first, so that no task sorts all phrases of one.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
