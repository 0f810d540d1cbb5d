"""Toxicity scores from gradient-boosted trees over dense text features."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.llm.tables import id_and_text
from callboard.sources.sinks import stored

# Plain insults, known before any label is read.
INSULTS = frozenset("""
    asshole bastard bitch clown creep disgusting dumb fool freak garbage idiot imbecile jerk loser moron
    pathetic pig retard scum scumbag stupid trash vermin worthless
""".split())

# Second-person words of the languages served.
SECOND_PERSON = frozenset("""
    you your yours yourself u ur du dich dir dein deine deiner ihr euch euer tu te toi ton ta tes vous votre vos
    tú ti tus usted ustedes vosotros
""".split())

# Signs that stand in for letters in disguised words.
DISGUISES = str.maketrans("0134578@$!|", "oieastbasil")
MARKS = ".,;:!?\"'()[]{}«»„“”…-*"
STEM = 5
NEAR = 5
FEATURES = ["words", "insults", "stems", "aimed", "capitals", "exclamations", "questions", "disguised"]


def text_features(text: str | None, insults: frozenset[str], stems: frozenset[str]) -> list[float]:
    """The ``FEATURES`` of a text. All but the first are rates per word or character."""
    text = text or ""
    words = [w.strip(MARKS) for w in text.lower().split()]
    hits, stem_hits, disguised = [], 0, 0
    for at, word in enumerate(words):
        if not word.isalpha() and word:
            plain = word.translate(DISGUISES)
            if plain != word and plain.isalpha() and not word.isdigit():
                disguised += 1
                word = plain
        if word in insults:
            hits.append(at)
        elif word[:STEM] in stems:
            stem_hits += 1
            hits.append(at)
    aimed = sum(any(w in SECOND_PERSON for w in words[max(0, at - NEAR) : at + NEAR + 1]) for at in hits)
    n, size = max(len(words), 1), max(len(text), 1)
    return [math.log1p(len(words)), (len(hits) - stem_hits) / n, stem_hits / n, aimed / n,
            sum(map(str.isupper, text)) / size if not text.islower() else 0.0, text.count("!") / n, text.count("?") / n, disguised / n]


def _telling_terms(sample: DataFrame, least_docs: int, most_terms: int) -> tuple[frozenset[str], frozenset[str]]:
    """Words and word stems that labelled toxic documents have and others lack."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, toxic = [], []
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = {w.strip(MARKS) for w in (text or "").lower().split()}
                own = words | {w[:STEM] + "*" for w in words if len(w) > STEM}
                terms += own
                toxic += [label] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(toxic, pa.int32())], ["term", "toxic"])

    totals = dict(sample.groupBy("toxic").count().collect())
    bad, good = totals.get(1, 0), totals.get(0, 0)
    counts = sample.mapInArrow(run, "term string, toxic int").groupBy("term").agg(
        F.sum("toxic").alias("b"), F.sum(1 - F.col("toxic")).alias("g")).where(F.col("b") >= least_docs)
    odds = F.log((F.col("b") + 0.5) / (bad - F.col("b") + 0.5)) - F.log((F.col("g") + 0.5) / (good - F.col("g") + 0.5))
    sure = odds / F.sqrt(1 / (F.col("b") + 0.5) + 1 / (F.col("g") + 0.5))
    told = counts.withColumn("odds", odds).withColumn("sure", sure).where("odds >= 2.5 and sure >= 2.5 and term <> ''")
    terms = [r["term"] for r in told.orderBy(F.desc("sure"), "term").limit(most_terms).collect()]
    return frozenset(t for t in terms if t[-1] != "*") | INSULTS, frozenset(t[:-1] for t in terms if t[-1] == "*")


def _features(rows: DataFrame, insults: frozenset[str], stems: frozenset[str]) -> DataFrame:
    """The features of ``text`` in place of it; other columns stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(t.as_py(), insults, stems) for t in batch.column("text")]
            values = np.array(found, float).reshape(-1, len(FEATURES))
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, *map(pa.array, values.T.copy())], [*rest.schema.names, *FEATURES])

    kept = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text"]
    scored = rows.mapInArrow(run, ", ".join([*kept, *(f"{f} double" for f in FEATURES)]))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(scored).drop(*FEATURES)


def toxicity_scores(docs: DataFrame, labels: DataFrame, may_train, sample: int = 20_000,
                    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """One row per input row: ``doc_id`` and ``score``, the calibrated probability of the toxic label.

    ``labels`` has the key and the label (0 or 1) of some documents; only those for whose
    ``doc_id`` the condition ``may_train`` holds are learned from, and of these about ``sample``
    at most, chosen by a hash of the key. Four fifths of the sample fit the lexicon and the
    trees, the rest calibrates the scores by isotonic regression. Null and empty texts are scored
    like any other. Null labels and labels of missing documents are ignored. If the labels have
    no toxic or no other document, nothing can be learned and every score is 0.
    """
    rows = id_and_text(docs, id_col, text_col)
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).where(
        F.col("toxic").isin(0, 1) & may_train).groupBy("doc_id").agg(F.min("toxic").alias("toxic"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chance = int(1_000_000 * min(1.0, sample / max(known.count(), 1)))
    # Of equal texts the one with the smallest doc_id teaches, so that every run learns the same.
    chosen = rows.join(known.where(draw < chance), "doc_id").groupBy("text").agg(F.min(F.struct("doc_id", "toxic")).alias("first")).select("first.*", "text")
    chosen = stored(chosen.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(5))), "labelled")
    fit, rest = chosen.where("fold <> 0").select("text", "toxic"), chosen.where("fold = 0").select("text", "toxic")
    if fit.select("toxic").distinct().count() < 2:
        return rows.select("doc_id", F.lit(0.0).alias("score"))

    insults, stems = _telling_terms(fit, 4, 4_000)
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(stored_features(fit, insults, stems))

    def raw(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("raw", vector_to_array("probability")[1])

    scored = raw(_features(rows, insults, stems))
    held = stored(raw(stored_features(rest, insults, stems)).select("raw", F.col("toxic").cast("double").alias("toxic")), "calibration")
    if held.select("toxic").distinct().count() == 2:
        scored = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(held).transform(scored)
    else:
        scored = scored.withColumn("score", F.col("raw"))
    return scored.select("doc_id", "score")


def stored_features(rows: DataFrame, insults: frozenset[str], stems: frozenset[str]) -> DataFrame:
    return stored(_features(rows, insults, stems), "features")
