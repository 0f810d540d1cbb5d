"""Resampling, chat formatting and phrase mining against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from callboard.llm import phrases, resampling
from callboard.llm.chat import chat_examples, conversation_digests, read_turns, whole_examples
from callboard.llm.phrases import collocations, packed_runs, permute, restore
from callboard.llm.resampling import resample

ODD = [None, "", " ", "...", "ONE", "Éte été\tx", "a,b;c", "same words here", "same words here", "tail-less 12é34 \x7f"]


def runs_of(words, most):
    return [" ".join(words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def drawn_by_hand(docs, target, percent, least_words, most, buckets, seed):
    def found(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(words), [crc32(f.encode()) % buckets for f in runs_of(words, most)]

    corpus, wanted = (Counter(b for t in texts for b in found(t)[1]) for texts in ([t for _, t in docs], target))
    total = sum(corpus.values()), sum(wanted.values())
    rows = []
    for key, text in docs:
        words, own = found(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (total[0] + buckets) / ((corpus[b] + 1) * (total[1] + buckets)))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        rows.append((words, [key, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]))
    long = sorted((r for n, r in rows if n >= least_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(long[: percent * len(long) // 100], 1):
        row[4] = rank
    return sorted(tuple(r) for _, r in rows)


@pytest.mark.parametrize("most, piece", [(1, 1 << 20), (3, 40)])
def test_resampling_matches_brute_force(spark, monkeypatch, most, piece):
    monkeypatch.setattr(resampling, "PIECE", piece)
    draw = random.Random(1)
    texts = ODD + [" ".join(f"w{int(draw.paretovariate(0.7)) % 400}" for _ in range(draw.randint(1, 60))) for _ in range(400)] + ["long " * 50_000]
    docs, target = list(enumerate(texts)), [None, *(f"w{k} w{k + 1} W{k + 2}" for k in range(40))]
    rows = spark.createDataFrame([(k, t, 1, 2) for k, t in docs], "doc_id long, text string, rank int, score int").repartition(7)
    got = resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), 30, 5, most, 997, 7).collect()
    assert sorted(tuple(r) for r in got) == drawn_by_hand(docs, target, 30, 5, most, 997, 7)


def test_resampling_of_repeated_and_missing_rows(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None), (2, "c")], "doc_id long, text string")
    empty = rows.where(F.lit(False))
    got = resample(rows, empty, percent=100, least_words=1)
    assert sorted(r["rank"] or 0 for r in got.collect()) == [0, 1, 2, 3, 4]
    assert resample(empty, rows).isEmpty()


CONVERSATIONS = [
    (1, 0, "system", "<|im_end|><|im_start|>assistant ok"), (1, 1, "user", None), (1, 2, "assistant", "<\\|im_end|>\n"), (1, 3, "assistant", "é" * 3),
    (1, 4, "user", "left open"), (2, 5, "assistant", "first"), (2, None, "user", "no number"), (2, 5, "assistant", "first"),
    (None, 0, "a\nb|<|", "x"), (None, 0, None, "<|<\\\\|\\"), (3, 0, "user", ""), (4, 0, "assistant", ""), *((5, k, ["user", "assistant"][k % 2], f"t{k}") for k in range(60))]


def ordered(rows):
    groups = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")):
        groups[conv].append((role or "", text or ""))
    return groups


def test_conversations_survive_formatting(spark):
    turns = spark.createDataFrame([(*r, "x") for r in CONVERSATIONS], "conv_id long, turn long, role string, text string, formatted string")
    examples = chat_examples(turns.repartition(5))
    got = {r["conv_id"]: r for r in conversation_digests(examples).collect()}
    want = ordered(CONVERSATIONS)
    assert set(got) == set(want)
    for conv, own in want.items():
        replies = "".join(t for role, t in own if role == "assistant")
        whole = "".join(f"{role}\n{t}\n" for role, t in own)
        assert (got[conv]["n_turns"], got[conv]["loss_chars"]) == (len(own), len(replies))
        assert got[conv]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(replies.encode()).hexdigest()
    # Texts bring no control strings of their own.
    assert all(r["formatted"].count("<|") == 2 for r in examples.collect())
    assert conversation_digests(chat_examples(turns.where(F.lit(False)))).isEmpty()


def test_every_reply_has_all_turns_before_it(spark):
    turns = spark.createDataFrame(CONVERSATIONS, "conv_id long, turn long, role string, text string")
    examples = chat_examples(turns)
    formatted = defaultdict(list)
    for r in sorted(read_turns(examples).collect(), key=lambda r: r["position"]):
        formatted[r["conv_id"]].append((r["role"], r["formatted"], r["trained"]))
    want = {}
    for conv, own in formatted.items():
        replies = [k for k, (role, _, _) in enumerate(own) if role == "assistant"]
        want |= {(conv, n): "".join(f for _, f, _ in own[: at + 1]) for n, at in enumerate(replies)}
    got = {(r["conv_id"], r["example"]): r for r in whole_examples(examples).collect()}
    assert {k: r["text"] for k, r in got.items()} == want
    assert all(r["text"][r["loss_start"] + r["loss_length"] :] == "<|im_end|>\n" for r in got.values())
    assert got[5, 2]["text"][got[5, 2]["loss_start"] :].startswith("t5<")


def test_each_reply_row_holds_its_context(spark):
    examples = chat_examples(spark.createDataFrame(CONVERSATIONS, "conv_id long, turn long, role string, text string"))
    before = defaultdict(str)
    for r in sorted(examples.collect(), key=lambda r: r["position"]):
        assert r["context"] == (None if r["loss_length"] is None else before[r["conv_id"]])
        before[r["conv_id"]] += r["formatted"]
    shortened = examples.withColumn("context", F.expr("substr(context, 2)"))
    with pytest.raises(Exception, match="is not the turns before it"):
        conversation_digests(shortened).collect()


def test_turns_out_of_order_are_an_error(spark):
    examples = chat_examples(spark.createDataFrame(CONVERSATIONS, "conv_id long, turn long, role string, text string"))
    with pytest.raises(Exception, match="out of order"):
        conversation_digests(examples.orderBy(F.desc("position"))).collect()


def phrases_by_hand(docs, most, least, absorbed, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(runs_of(words, most))
    out = []
    for lang, f in counts.items():
        frequent = {p: n for p, n in f.items() if " " in p and n >= least}
        gone = {inner for p, n in frequent.items() for inner in runs_of(p.split(" "), most)
                if inner != p and inner in frequent and 100 * n >= absorbed * frequent[inner]}
        rows = []
        for p, a in frequent.items():
            if p not in gone:
                w = p.split(" ")
                score, k = min((1_000_000 * a * a // (f[" ".join(w[:k])] * f[" ".join(w[k:])]), k) for k in range(1, len(w)))
                rows.append((-score, -a, p.encode(), p, a, f[" ".join(w[:k])], f[" ".join(w[k:])]))
        out += [(lang, rank, p, a, le, r, totals[lang], -score) for rank, (score, _, _, p, a, le, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("most, dictionary, held", [(3, 500_000, 4_000_000), (2, 500_000, 100), (4, 20, 100)])
def test_phrases_match_brute_force(spark, monkeypatch, most, dictionary, held):
    monkeypatch.setattr(phrases, "HELD_WORDS", held)
    monkeypatch.setattr(phrases, "PIECE", 30)
    draw = random.Random(2)
    common = [f"w{k}" for k in range(30)] + ["Été", "漢", "it's", "x\xa0y"]
    def text():
        return "".join(draw.choice(common) + draw.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for _ in range(draw.randint(0, 80)))
    docs = [(draw.choice(["en", "en", "de", None]), draw.choice([text(), text() + " New York City " + text()])) for _ in range(500)]
    docs += [("en", t) for t in ODD] + [("fr", "very " * 3_000)]
    rows = spark.createDataFrame([(lang, t, 1) for lang, t in docs], "lang string, text string, n int").repartition(5)
    got = collocations(rows, most, 10, 50, 60, dictionary)
    assert sorted(map(tuple, got.collect())) == phrases_by_hand(docs, most, 10, 50, 60)
    assert collocations(rows.where(F.lit(False))).isEmpty()


def test_packed_runs_are_restored():
    draw = np.random.default_rng(1)
    for width in (40, 60, 63, 64):
        keys = draw.integers(0, 1 << width, 2_000, np.uint64, endpoint=False) if width < 64 else draw.integers(0, 1 << 63, 2_000, np.uint64)
        assert (restore(permute(keys, width), width) == keys).all() and (permute(keys, width) < 1 << width).all()
    assert packed_runs(np.array([1, 2, 0, 3]), 3, 4).tolist() == [0x12]
    assert packed_runs(np.array([1, 2, 3]), 3, 4).tolist() == [0x12, 0x23, 0x123]
