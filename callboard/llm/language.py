"""Language identification with Bloom filters of n-grams that hold a bit per language.

A slot of the filter is a bitmask of languages. The slots of an n-gram's hashes, combined with
AND, give all languages whose filter contains the n-gram, in one look-up for all of them. The
counts per language, less the hits that the filter's false positives are expected to add, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.llm.tables import id_and_text, utf8_values

UNKNOWN = "und"
SLOTS = 1 << 18
HASHES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))
PIECE = 1 << 20
# The run of four characters none of which is a letter.
BLANK = 0x20202020
# Fine enough that a language of any number of documents still gets its share of the sample.
DRAWS = 1 << 60

# Lower-case ASCII letters; other ASCII characters count as white space, other bytes stay.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def grams(text: bytes) -> np.ndarray:
    """The runs of four bytes of a text, as numbers, with white space at both ends."""
    raw = np.frombuffer(b" " + text.translate(_LETTERS) + b"   ", np.uint8).astype(np.uint32)
    return raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24


def _slots(values: np.ndarray) -> list[np.ndarray]:
    return [(values.astype(np.uint64) * h >> np.uint64(46)).astype(np.int64) for h in HASHES]


@dataclass
class LanguageFilters:
    """The learned filters: ``masks`` has a row of slots for each 64 languages."""

    languages: list[str]
    masks: np.ndarray
    false_rates: np.ndarray

    @classmethod
    def of(cls, known: dict[str, list[int]]) -> LanguageFilters:
        languages = sorted(known)
        masks = np.zeros((max(1, -(-len(languages) // 64)), SLOTS), np.uint64)
        rates = np.zeros(len(languages))
        for k, language in enumerate(languages):
            bit = np.uint64(1 << (k % 64))
            for slots in _slots(np.array(known[language], np.uint32)):
                masks[k // 64, slots] |= bit
            rates[k] = np.count_nonzero(masks[k // 64] & bit) / SLOTS
        return cls(languages, masks, rates ** len(HASHES))

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The language and the share of the text's n-grams with letters that it accounts for."""
        if not text or not any(map(str.isalpha, text.decode("utf-8", "replace"))) or not self.languages:
            return UNKNOWN, 0.0
        hits, total = np.zeros(len(self.languages)), 0
        for start in range(0, len(text), PIECE):
            values = grams(text[start : start + PIECE])
            values = values[values != BLANK]
            total += len(values)
            slots = _slots(values)
            for group, masks in enumerate(self.masks):
                found = masks[slots[0]] & masks[slots[1]] & masks[slots[2]]
                for k in range(64 * group, min(64 * group + 64, len(self.languages))):
                    hits[k] += np.count_nonzero(found & np.uint64(1 << (k % 64)))
        share = np.maximum(hits - total * self.false_rates, 0) / (1 - self.false_rates) / total
        return self.languages[int(share.argmax())], float(min(share.max(), 1.0))


def learn_languages(docs: DataFrame, sample_per_language: int = 2_000, grams_per_language: int = 3_000,
                    text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageFilters:
    """Learn filters from labelled documents.

    The filters are fitted on about ``sample_per_language`` documents of each language, chosen by
    a hash of their ids (all, if fewer); each keeps its language's ``grams_per_language`` most
    frequent n-grams. Both numbers bound what reaches the driver. Rows without text or language
    teach nothing.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                       F.pmod(F.xxhash64(F.col(id_col)), F.lit(DRAWS)).alias("draw")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters.of({})
    chance = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(DRAWS * min(1, sample_per_language / n)))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), utf8_values(batch.column("text"))):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                joined = b"    ".join(own)
                for start in range(0, len(joined), PIECE):
                    values, counts = np.unique(grams(joined[start : start + PIECE]), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(values)), pa.array(values.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    sample = rows.where(F.col("draw") < F.element_at(chance, F.col("lang"))).select("lang", "text")
    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counted.where(F.col("gram") != BLANK).withColumn("rank", rank).where(F.col("rank") <= grams_per_language)
    known: dict[str, list[int]] = {lang: [] for lang in sizes}
    for row in top.select("lang", "gram").collect():
        known[row["lang"]].append(row["gram"])
    return LanguageFilters.of(known)


def identify_language(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    The score is the share of the text's n-grams with letters that the filter of the chosen language knows; ties
    go to the language first by name. A null text, or one without a letter, is ``und`` with score
    0, and so is every text if nothing was learned. Whole texts are read, in pieces of a mebibyte.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [filters.predict(text) for text in utf8_values(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
