"""Mixing against a plain weighted fair queue and hand-made targets."""

import random

from pyspark.sql import functions as F

from behavio.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, budget, open_ = {}, sum(sizes.values()), set(sizes)
    while open_:
        level = budget / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            budget -= target[s]
        open_ -= full
    return target


def test_each_source_comes_near_its_target(spark):
    draw = random.Random(1)
    rows = []
    for source, n in (("b", 900), ("a", 60), (None, 80), ("É", 3), ("Z", 200), ("none", 0)):
        rows += [(len(rows) + i, "w " * draw.randrange(40), source) for i in range(n)]
    rows += [(5000, None, "only null"), (5001, "", "b"), (5002, "x\x0by\tz" + " w", "b"), (5003, "w " * 30, "a"), (5003, "w " * 30, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes, longest = {}, {}
    for _, text, source in rows:
        n = len((text or "").encode().split())
        sizes[source] = sizes.get(source, 0) + n
        longest[source] = max(longest.get(source, 0), n)
    want = plain_targets(sizes)

    taken = mixing.times_taken(docs, (5, 2, 1), 3, 7)
    assert taken.where(F.size("times") > 3).count() == 0
    got = {r.pool[1:] if r.pool else None: r.target for r in taken.select("pool", "target").distinct().collect()}
    assert {s: round(t, 6) for s, t in got.items()} == {s: round(t, 6) for s, t in want.items()}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    out = mixed.collect()
    for source in sizes:
        words = sum(len((r.text or "").encode().split()) for r in out if r.source == source)
        assert abs(words - want[source]) <= 2 * longest[source] + 1
    assert sorted(map(str, out)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))
    early = [r.source for r in out[: len(out) // 4]]
    assert set(early) >= {"a", "b", "Z", None}  # sources take turns instead of following each other


def test_odd_tables(spark):
    kind = "doc_id long, text string, source string, pool string, size int"
    assert mixing.mix(spark.createDataFrame([], kind)).count() == 0
    empty = spark.createDataFrame([(1, None, None, "p", 3), (2, " ", "s", "p", 3)], kind)
    assert mixing.mix(empty).count() == 0
    one = spark.createDataFrame([(None, "a b", "s", "p", 3)], kind)
    assert [tuple(r) for r in mixing.mix(one).collect()] == [(None, "a b", "s", "p", 3)]
