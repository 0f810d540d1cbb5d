"""Connected components against a plain search, on made-up links."""

from __future__ import annotations

import random

from callboard.operators.graph import connected_components, weighted_ranks


def test_components_match_a_search(spark):
    draw = random.Random(5)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] + [(1000 + i, 1001 + i) for i in range(40)] + [(3, 3), (None, 4)]
    root = {x: x for pair in links for x in pair if x is not None}
    for _ in root:
        for a, b in links:
            if a is not None and a != b:
                root[a] = root[b] = min(root[a], root[b])
    linked = {x for a, b in links if a is not None and a != b for x in (a, b)}
    got = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert len(got) == len(linked) and dict(got) == {x: root[x] for x in linked}
    assert connected_components(spark.createDataFrame([], "x long, y long")).isEmpty()


def test_ranks_of_a_small_graph(spark):
    """Two nodes that link to each other and one that only gives, worked out by hand."""
    links = spark.createDataFrame([("a", "b", 2), ("b", "a", 1), ("c", "a", 5)], "a string, b string, weight long")
    got = dict(weighted_ranks(links).collect())
    c = 0.05
    a = (c + 0.85 * c + 0.85 * c) / (1 - 0.85**2)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[k] - v) < 1e-4 * v for k, v in {"a": a, "b": c + 0.85 * a, "c": c}.items())
    assert weighted_ranks(links.limit(0)).isEmpty()
