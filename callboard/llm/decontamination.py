"""Benchmark items that leaked into documents.

An item is compared with windows of its own length. A similar window holds most of the item's
five-word shingles, so it has at least one of the few that are rarest among the items: these
shingles name the documents and items to compare. In such a document every shingle that it shares
with the item places a window, and all windows are verified by the exact similarity of the
weighted shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.llm.tables import id_and_text
from callboard.sources.sinks import stored

SHINGLE = 5


def _words(text: str) -> Column:
    """Lower-case words between white space."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")), " ")


def _shingles(words: str) -> Column:
    """A hash per run of five words, in order; the last four positions have none."""
    return F.expr(f"transform({words}, (w, i) -> xxhash64(w, {', '.join(f'get({words}, i + {k})' for k in range(1, SHINGLE))}))")


_SIMILARITY = """
    aggregate(array_union(own, known), struct(0 as both, 0 as either), (s, x) -> struct(
        s.both + least(size(filter(own, y -> y = x)), size(filter(known, y -> y = x))) as both,
        s.either + greatest(size(filter(own, y -> y = x)), size(filter(known, y -> y = x))) as either),
        s -> s.both / s.either)
"""


def leaked_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                 broadcast_shingles: int = 2_000_000, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``first_word``, ``words``, ``similarity``.

    One row per document and item, with the most similar window (of equal ones the first) among
    those in which some five-word shingle stands where it stands in the item. The
    similarity is the Jaccard coefficient of the five-word shingles, each weighted by how often it
    occurs. Null and empty texts leak nothing. Items of fewer than five words are ignored: they
    cannot be told from ordinary text. Repeated documents or items add no rows. Items are sent
    to every task only if they have up to ``broadcast_shingles`` shingles together; beyond that the joins shuffle.
    """
    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if few else df

    items = id_and_text(benchmark, item_id_col, item_text_col).toDF("item_id", "text").distinct()
    items = items.withColumn("item_words", _words("text")).where(F.size("item_words") >= SHINGLE)
    items = stored(items.select(F.monotonically_increasing_id().alias("item"), "item_id", F.size("item_words").alias("words"),
                                F.slice(_shingles("item_words"), 1, F.size("item_words") - SHINGLE + 1).alias("known")), "items")
    few = (items.agg(F.sum(F.size("known"))).first()[0] or 0) <= broadcast_shingles
    known = items.select("item", "words", F.posexplode("known").alias("item_at", "shingle"))
    # A window without any of these has too few of the item's shingles left to reach the similarity.
    spread = known.groupBy("shingle").agg(F.count("*").alias("uses"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("uses", "shingle", "item_at"))
    rare = known.join(spread, "shingle").withColumn("rank", rank).where(
        F.col("rank") <= F.floor((F.col("words") - SHINGLE + 1) * (1 - similarity) + 1e-9) + 1)
    rare = stored(rare.select("item", "shingle").distinct(), "rare-shingles")

    texts = id_and_text(docs, id_col, text_col).where("text is not null")

    def placed(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", _words("text").alias("text_words")).select(
            "doc_id", F.posexplode(_shingles("text_words")).alias("at", "shingle"))

    pairs = stored(placed(texts).join(small(rare), "shingle").select("doc_id", "item").distinct(), "pairs")
    likely = texts.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi")
    wanted = pairs.join(small(known), "item")
    windows = placed(likely).join(wanted, ["doc_id", "shingle"]).select(
        "doc_id", "item", "words", (F.col("at") - F.col("item_at")).alias("first_word")).distinct()
    by_doc = windows.groupBy("doc_id").agg(F.collect_list(F.struct("item", "first_word", "words")).alias("windows"))

    found = likely.join(by_doc, "doc_id").select("doc_id", _words("text").alias("text_words"), "windows").select(
        "doc_id", "text_words", F.explode("windows").alias("at")).select(
        "doc_id", "at.*", F.expr("slice(text_words, greatest(at.first_word, 0) + 1, at.words + least(at.first_word, 0))").alias("own_words"))
    found = found.select("doc_id", "item", "first_word",
                         F.slice(_shingles("own_words"), 1, F.greatest(F.size("own_words") - SHINGLE + 1, F.lit(0))).alias("own"))
    scored = found.join(small(items), "item").withColumn("similarity", F.expr(_SIMILARITY)).where(F.col("similarity") >= similarity)
    return scored.groupBy("doc_id", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("first_word")).alias("first"), "words")).alias("best")).select(
        "doc_id", "item_id", F.greatest(-F.col("best.first"), F.lit(0)).alias("first_word"), "best.words", "best.similarity")
