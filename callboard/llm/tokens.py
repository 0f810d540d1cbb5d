"""Token counts and token ids of whole texts, encoded in batches."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callboard.llm.tables import id_and_text

BATCH_BYTES = 8 << 20
# Characters of a text that are encoded at once.
PIECE = 1 << 20
# How the texts of byte-level vocabularies are split before their merges apply.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Texts of other characters may be split differently by libraries that follow different versions of Unicode.
SETTLED_CHARACTERS = r"^[\n\r\t -~\x{a1}-\x{24f}\x{2010}-\x{2027}\x{20ac}]*$"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition; tasks get the text, so executors don't need the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one character: printable ones as themselves, the others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def safe_pieces(text: str, size: int) -> Iterator[str]:
    """Cut a text into pieces of about ``size`` characters, before single spaces, where a token always starts."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + size)
        while end > 0 and text[end - 1].isspace():
            end = text.find(" ", end + 1)
        end = end if end > 0 else len(text)
        yield text[start:end]
        start = end


class BatchEncoder:
    """Encodes batches of texts with a tokenizer of the ``tokenizers`` library.

    Byte-level tokenizers have the same merges in ``tiktoken``, which applies them several times faster.
    It encodes all texts that both libraries split alike; the rest, and the texts of other
    tokenizers, go to the library itself.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.definition = definition
        parts = json.loads(definition)
        split, model, added = parts["pre_tokenizer"] or {}, parts["model"], parts["added_tokens"]
        merges = (m if isinstance(m, str) else " ".join(m) for m in model.get("merges", []))
        self.added = "|".join(re.escape(t["content"]) for t in added)
        self.merges = None
        if (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
                and parts["normalizer"] is None and parts["truncation"] is None and parts["padding"] is None
                and model["type"] == "BPE" and not model.get("dropout") and not model.get("ignore_merges")
                and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in added)
                # The order of the ids must be that of the merges.
                and all(model["vocab"].get(m.replace(" ", "")) == 256 + k for k, m in enumerate(merges))):
            characters = byte_characters()
            ranks = {bytes(map(characters.__getitem__, token)): n for token, n in model["vocab"].items() if characters.keys() >= set(token)}
            # The library looks for special tokens at every character if there are none, so it gets one that no settled text has.
            self.merges = tiktoken.Encoding("merges", pat_str=BYTE_LEVEL_PATTERN, special_tokens={"\0": max(ranks.values()) + 1}, mergeable_ranks=ranks)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The library's tokenizer, which most tasks never need."""
        return Tokenizer.from_str(self.definition)

    def _merged(self, piece: str) -> np.ndarray:
        return self.merges.encode_to_numpy(piece, allowed_special=set(), disallowed_special=())

    def _ids(self, texts: pa.Array) -> Iterator[Iterator[list[int] | np.ndarray]]:
        """The ids of each text, in parts; null counts as empty."""
        texts = pc.fill_null(texts, "")
        alike = pc.match_substring_regex(texts, SETTLED_CHARACTERS)
        if self.added:
            alike = pc.and_not(alike, pc.match_substring_regex(texts, self.added))
        for text, fast in zip(texts, alike.to_pylist()):
            text = text.as_py()
            pieces = safe_pieces(text, PIECE) if self.merges else [text]
            if fast and self.merges:
                yield map(self._merged, pieces)
            else:
                yield (self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids for piece in pieces)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text; null counts as empty."""
        return np.fromiter((sum(map(len, ids)) for ids in self._ids(texts)), np.int64, len(texts))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit numbers; null counts as empty."""
        return [np.concatenate([np.zeros(0, np.uint32), *(np.asarray(part, np.uint32) for part in ids)]) for ids in self._ids(texts)]


def byte_batches(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text, or of one longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start = held = 0
    for row, size in enumerate(sizes.tolist()):
        if row > start and held + size > limit:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the path of a ``.json`` file of the ``tokenizers`` library. Whole texts are
    counted, without added special tokens; null counts as empty and has no tokens. Rows may
    repeat. ``over_limit`` says whether a text has more than ``limit`` tokens.
    """
    definition = read_tokenizer(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(definition)
        for batch in batches:
            for part in byte_batches(batch, "text"):
                sizes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), sizes, pa.array(encoder.count(part.column("text")))], ["doc_id", "n_bytes", "n_tokens"])

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
