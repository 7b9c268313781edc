"""Connected components against a plain union of sets."""

import random

import pytest

from clickrank.operators.components import component_labels


def _expected(links):
    group = {}
    for a, b in links:
        if a is None or b is None:
            continue
        joined = group.get(a, {a}) | group.get(b, {b})
        for node in joined:
            group[node] = joined
    return {node: min(members) for node, members in group.items()}


CHAIN = [(i, i + 1) for i in range(60)]
HUB = [(1000, i) for i in range(100, 300)]
RANDOM = [(random.Random(i).randrange(90), random.Random(-i - 1).randrange(90)) for i in range(60)]


@pytest.mark.parametrize(
    "links", [[], [(5, 5)], [(2, 1), (1, 2), (2, 1), (None, 3), (4, None)], CHAIN + HUB, RANDOM]
)
def test_components(spark, links):
    rows = component_labels(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r["node"] for r in rows})
    assert {r["node"]: r["component"] for r in rows} == _expected(links)


def test_text_nodes(spark):
    links = spark.createDataFrame([("b", "c"), ("a", "c"), ("x", "y")], "a string, b string")
    assert {tuple(r) for r in component_labels(links).collect()} == {
        ("a", "a"), ("b", "a"), ("c", "a"), ("x", "x"), ("y", "x"),
    }
