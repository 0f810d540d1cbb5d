"""Licence notices in documents, found by comparing passages with licence templates."""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.llm.tables import id_and_text

_GNU = ("{0}: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as published by "
        "the Free Software Foundation, either version {2} of the License, or (at your option) any later version.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.")

# The notices, file headers and permission texts by which works name their licence.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
            "notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("GPL-2.0", _GNU.format("This program is free software", "", 2)),
    ("GPL-3.0", _GNU.format("This program is free software", "", 3)),
    ("LGPL-2.1", _GNU.format("This library is free software", "Lesser ", "2.1")),
    ("LGPL-3.0", _GNU.format("This program is free software", "Lesser ", 3)),
    ("AGPL-3.0", _GNU.format("This program is free software", "Affero ", 3)),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]


# Words so frequent in any text that they tell nothing about it.
COMMON = frozenset("a all be by can except found in into is may not of that the this to use you".split())


def _template_words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def _required_words(templates: list[list[str]], threshold: float) -> list[str]:
    """Words of which every passage that reaches the threshold has at least one.

    A match shares at least ``threshold / (2 - threshold)`` of a template's bigrams. So if the
    bigrams without any chosen word are fewer than that, a match must contain a chosen word.
    Long words are chosen first and common ones last, so that few other texts have any.
    """
    chosen: set[str] = set()
    for words in templates:
        bigrams = set(zip(words, words[1:]))
        least = threshold / (2 - threshold) * len(bigrams)
        for word in sorted(set(words), key=lambda w: (w in COMMON or w.isdigit(), -len(w), w)):
            if sum(not chosen & {*b} for b in bigrams) < least:
                break
            chosen.add(word)
    return sorted(chosen)


def _bigrams(words: Column) -> Column:
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(pairs)


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] = NOTICES, threshold: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices in each document: ``doc_id``, ``license``, ``similarity``, ``notice``.

    Texts are normalised to lower-case words. Wherever a text shares a pair of neighbouring words
    with a template, the passage of the template's length around it is compared with the template by
    the Dice coefficient over distinct word bigrams. So a notice is found inside a line and across
    lines. Of passages that overlap by more than half of the shorter one, the nearest to its template
    counts, ties going to the longer one, then to the licence first by name. One row is returned per
    document and licence, with the passage that is nearest to a template (of equal ones the
    shortest). Null and empty texts have no notices; repeated rows give their notices once. Templates
    of fewer than two words are refused, for they have no bigrams.
    """
    split = [_template_words(text) for _, text in templates]
    if min(map(len, split)) < 2:
        raise ValueError("a template needs at least two words")
    ratio = threshold / (2 - threshold)
    known, places = [], []
    for k, ((name, _), words) in enumerate(zip(templates, split)):
        pairs = [" ".join(p) for p in zip(words, words[1:])]
        # Pairs of two common words would place passages in any text; the others place every match.
        telling = {p for p in pairs if not COMMON.issuperset(p.split())} or set(pairs)
        least = max(1, math.ceil(ratio * len(set(pairs)) - 1e-9) - len(set(pairs) - telling))
        known.append((k, name, len(words), sorted(set(pairs))))
        places += [(k, least, len(words), at, p) for at, p in enumerate(pairs) if p in telling]
    spark = docs.sparkSession
    known = F.broadcast(spark.createDataFrame(known, "template int, license string, words int, known array<string>"))
    places = F.broadcast(spark.createDataFrame(places, "template int, least int, words int, template_at int, pair string"))

    required = _required_words(split, threshold)
    # A one-element array, so that the text is lower-cased once and not once per word.
    likely = F.exists(F.array(F.lower("text")), lambda text: reduce(or_, [text.contains(w) for w in required]))
    # The text's hash tells rows without a doc_id, or with the same one, apart.
    texts = id_and_text(docs, id_col, text_col).where(likely).withColumn("row", F.struct("doc_id", F.xxhash64("text").alias("hash")))
    words = F.transform(F.regexp_extract_all("text", F.lit("([A-Za-z0-9]+)")), F.lower)
    pairs = texts.select("row", words.alias("own")).select("row", F.posexplode(F.zip_with(
        "own", F.slice("own", 2, F.greatest(F.size("own"), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))).alias("at", "pair"))
    placed = pairs.join(places, "pair").groupBy("row", "template", "least", "words").agg(
        F.collect_set("pair").alias("shared"), F.collect_set(F.greatest(F.col("at") - F.col("template_at"), F.lit(0))).alias("first"))
    placed = placed.where(F.size("shared") >= F.col("least")).groupBy("row").agg(
        F.collect_list(F.struct("template", "words", "first")).alias("placed"))

    # Each word with what follows it, so that a notice is returned as it was written.
    parts = F.regexp_extract_all("text", F.lit("([A-Za-z0-9]+[^A-Za-z0-9]*)"))
    passages = texts.dropDuplicates(["row"]).join(placed, "row").select("row", parts.alias("parts"), F.explode("placed").alias("at")).select(
        "row", "at.template", F.expr("transform(at.first, f -> struct(f as first, slice(parts, f + 1, at.words) as parts))").alias("passages"))
    passages = passages.select("row", "template", F.explode("passages").alias("passage")).select(
        "row", "template", "passage.first", F.trim(F.array_join("passage.parts", "")).alias("notice"))
    passages = passages.withColumn("own", _bigrams(F.regexp_extract_all(F.lower("notice"), F.lit("([a-z0-9]+)"))))
    scored = passages.join(known, "template").withColumn(
        "similarity", 2 * F.size(F.array_intersect("own", "known")) / (F.size("own") + F.size("known")))
    near = scored.where(F.col("similarity") >= threshold).groupBy("row").agg(F.collect_list(F.struct(
        (-F.col("similarity")).alias("far"), (-F.col("words")).alias("size"), "license", "first", "notice")).alias("all"))
    best = near.select("row.doc_id", F.explode(F.expr("""
        filter(all, x -> not exists(all, y -> y.license <> x.license
            and struct(y.far, y.size, y.license) < struct(x.far, x.size, x.license)
            and 2 * (least(x.first - x.size, y.first - y.size) - greatest(x.first, y.first)) > least(-x.size, -y.size)))
        """)).alias("x")).groupBy("doc_id", "x.license").agg(
        F.min(F.struct("x.far", F.length("x.notice").alias("length"), "x.notice")).alias("best"))
    return best.select("doc_id", "license", (-F.col("best.far")).alias("similarity"), "best.notice")
