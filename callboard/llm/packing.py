"""Packing documents into fixed-length token sequences, related documents together.

Each shard of documents has an inverted index scored by BM25. A seed document opens a window,
the index returns its nearest unused neighbours, and these fill the window in that order. What a
window cannot hold of a document opens the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.llm.tables import id_and_text
from callboard.sources.sinks import stored
from callboard.llm.tokens import BatchEncoder, byte_batches, read_tokenizer

K1, B = 1.2, 0.75


def best_first(scores: np.ndarray, found: np.ndarray, at_once: int = 16) -> Iterator[int]:
    """``found`` by descending score, equal ones in order. A window needs few, so the rest is only sorted if asked for."""
    while len(found):
        own = scores[found]
        least = np.partition(own, -at_once)[-at_once] if len(own) > at_once else own.min()
        top = found[own >= least]
        yield from top[np.argsort(-scores[top], kind="stable")].tolist()
        found, at_once = found[own < least], at_once * 8


class ShardIndex:
    """The BM25 inverted index of one shard. Terms are token ids.

    Terms that more than an eighth of the documents have are kept as rows of a matrix, which is at most
    eight times as large as their posting lists and much faster to add up.
    """

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.size = len(docs)
        lengths = np.fromiter(map(len, docs), np.int64, self.size)
        owner = np.repeat(np.arange(self.size), lengths)
        pairs, counts = np.unique(np.concatenate(docs).astype(np.int64) * self.size + owner, return_counts=True)
        terms, owners = np.divmod(pairs, self.size)
        norm = K1 * (1 - B + B * lengths[owners] / mean_length)
        weights = idf[terms] * counts * (K1 + 1) / (counts + norm)
        uses = np.bincount(terms, minlength=len(idf))
        common = np.flatnonzero(uses > max(1, self.size // 8))
        row = np.full(len(idf), -1)
        row[common] = np.arange(len(common))
        dense = row[terms] >= 0
        self.matrix = np.zeros((len(common), self.size), np.float32)
        self.matrix[row[terms[dense]], owners[dense]] = weights[dense]
        # A term that no other document has finds nothing.
        rare = ~dense & (uses[terms] > 1)
        self.docs, self.weights = owners[rare], weights[rare]
        self.bounds = np.searchsorted(terms[rare], np.arange(len(idf) + 1))
        self.row = row

    def neighbours(self, ids: np.ndarray, used: np.ndarray) -> Iterator[int]:
        """Unused documents that share a term with the document of these tokens, best first."""
        terms = np.unique(ids)
        rows = self.row[terms]
        asked = np.zeros(len(self.matrix), np.float32)
        asked[rows[rows >= 0]] = 1
        scores = (asked @ self.matrix).astype(np.float64)
        terms = terms[rows < 0].astype(np.int64)
        begins, sizes = self.bounds[terms], self.bounds[terms + 1] - self.bounds[terms]
        places = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        scores += np.bincount(self.docs[places], self.weights[places], self.size)
        return best_first(scores, np.flatnonzero((scores > 0) & ~used))


def packing_order(index: ShardIndex, docs: list[np.ndarray], window: int) -> list[int]:
    """The order in which the documents fill the windows, one after another."""
    used, order, filled, following = np.zeros(index.size, bool), [], 0, iter(range(index.size))
    near: Iterator[int] = iter(())
    while len(order) < index.size:
        doc = next((d for d in near if not used[d]), None)
        if doc is None:
            doc = next(d for d in following if not used[d])
        used[doc] = True
        order.append(doc)
        opens = filled % window == 0 or filled // window != (filled + len(docs[doc])) // window
        filled += len(docs[doc])
        if filled % window == 0:
            near = iter(())  # the window is full; the next unused document is a seed
        elif opens:
            near = index.neighbours(docs[doc], used)
    return order


def sequence_starts(total: int, window: int) -> np.ndarray:
    """Where the sequences start: one per full window, then powers of two for what remains."""
    rest = total % window
    tail = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return np.cumsum([0, *[window] * (total // window), *tail])[:-1]


def pack_sequences(docs: DataFrame, tokenizer: str, window: int = 1024, separator: int = 0,
                   shard_tokens: int = 2_000_000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids`` (as
    little-endian unsigned 32-bit numbers), ``doc_tokens`` (with the ``separator`` that ends each
    document), ``sequence_id`` and ``offset`` (its place in the sequence). Every id lies in exactly
    one piece. Sequences are full, but for the last tokens of a shard, which make sequences whose
    lengths are powers of two. A null or empty text is its separator alone. Repeated rows are
    packed as often as they occur.

    A shard is a run of documents of one input split with about ``shard_tokens`` tokens, which
    bounds the memory; documents of one source tend to lie together. The document frequencies and
    the mean length are those of all documents; they are one number per id of the vocabulary.
    """
    definition = read_tokenizer(tokenizer)
    encoder = BatchEncoder(definition)
    vocabulary = max(encoder.tokenizer.get_vocab_size(with_added_tokens=True), separator + 1)
    kind = np.uint16 if vocabulary <= 1 << 16 else np.uint32

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(definition)
        for batch in batches:
            for part in byte_batches(batch, "text"):
                ids = [np.append(x.astype(kind), kind(separator)).tobytes() for x in encoder.encode(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows, total = np.zeros(vocabulary, np.int64), 0, 0
        for batch in batches:
            for raw in batch.column("ids").to_pylist():
                ids = np.frombuffer(raw, kind)
                found[np.unique(ids)] += 1
                rows, total = rows + 1, total + len(ids)
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[terms, -1, -2]), pa.array(np.r_[found[terms], rows, total])], ["term", "n"])

    source = id_and_text(docs, id_col, text_col)
    id_type = source.schema["doc_id"].dataType.simpleString()
    coded = stored(source.mapInArrow(encode, f"doc_id {id_type}, ids binary"), "token-ids")
    counts = dict(coded.select("ids").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    rows, total = counts.pop(-1, 0), counts.pop(-2, 0)
    seen = np.zeros(vocabulary)
    seen[list(counts)] = list(counts.values())
    idf, mean_length = np.log1p((rows - seen + 0.5) / (seen + 0.5)), total / max(rows, 1)

    def pack(keys: pa.Array, texts: list[np.ndarray], sequence: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.array(packing_order(ShardIndex(texts, idf, mean_length), texts, window))
        begins = np.cumsum(lengths[order]) - lengths[order]
        starts = sequence_starts(int(lengths.sum()), window)
        cuts = np.union1d(begins, starts)
        ends = np.r_[cuts[1:], lengths.sum()]
        place = np.searchsorted(begins, cuts, "right") - 1
        own = np.searchsorted(starts, cuts, "right") - 1
        first, doc = cuts - begins[place], order[place]
        ids = [texts[d][a : a + n].astype("<u4").tobytes() for d, a, n in zip(doc.tolist(), first.tolist(), (ends - cuts).tolist())]
        columns = {"doc_id": keys.take(pa.array(doc)), "start": pa.array(first), "length": pa.array(ends - cuts),
                   "ids": pa.array(ids, pa.binary()), "doc_tokens": pa.array(lengths[doc]),
                   "sequence_id": pa.array(sequence + own), "offset": pa.array(cuts - starts[own])}
        return pa.RecordBatch.from_pydict(columns), sequence + len(starts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        keys, texts, held = [], [], 0
        for batch in batches:
            for key, raw in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                keys.append(key)
                texts.append(np.frombuffer(raw, kind))
                held += len(texts[-1])
                if held >= shard_tokens:
                    out, sequence = pack(pa.array(keys, batch.schema.field("doc_id").type), texts, sequence)
                    yield out
                    keys, texts, held = [], [], 0
        if texts:
            yield pack(pa.array(keys, batch.schema.field("doc_id").type), texts, sequence)[0]

    return coded.mapInArrow(run, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
