"""Suggestions for misspelt keys against measuring every pair. The keys are made up for the test."""

import random

from clickrank.operators.spelling import nearest_keys
from clickrank.plans import keylists


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _nearest(lost, known):
    want = set()
    for key in lost:
        near = [(d, -n, tag) for tag, n in known.items() if 0 < (d := _distance(key, tag)) <= 2]
        if near:
            d, n, tag = min(near)
            want.add((key, tag, d, -n))
    return want


def test_nearest_of_all_keys(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abéß語🙂", k=rng.choice([1, 2, 3, 5, 17, 40])))
    known = {word() + end: rng.randrange(5) for end in ("", "#link", "#other") for _ in range(60)}
    lost = {"", "a"}
    for key in known:
        letters = list(key)
        for _ in range(rng.randrange(1, 4)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randrange(2)] = rng.choice(["", "a", "x"])
        lost.add("".join(letters))
    lost -= known.keys()
    got = nearest_keys(
        spark.createDataFrame([(k,) for k in lost], "tag string"),
        spark.createDataFrame(list(known.items()), "tag string, total long"),
    )
    assert {tuple(r) for r in got.collect()} == _nearest(lost, known)


def test_every_lost_key_of_the_lists_has_a_row(spark, tmp_path):
    clicks = [("Rivers", "link", 5), ("Rivers", "link", 2), ("Rovers", "link", 7), (" Lakes", "link ", 1), ("Lakes", None, 9)]
    lines = [("a", 1, "9\tRivers#link"), ("a", 2, "8\tRiver#link"), ("a", 3, "8\tRiver#link\r"), ("b", 1, "7\tRvers#link"), ("b", 2, "1\tSeas#other")]
    spark.createDataFrame(clicks, "curr string, type string, n long").write.parquet(f"{tmp_path}/clickstream.parquet")
    spark.createDataFrame(lines, "list_name string, line_no long, line string").write.parquet(f"{tmp_path}/key_lists.parquet")
    got = {tuple(r) for r in keylists.suggest_key_list_fixes(spark, str(tmp_path)).collect()}
    assert got == {
        ("a", "River#link", "Rivers#link", 1, 7),
        ("b", "Rvers#link", "Rivers#link", 1, 7),
        ("b", "Seas#other", None, None, None),
    }
