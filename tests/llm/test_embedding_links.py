"""Vector links against a comparison of all pairs."""

import math

import numpy as np

from behavio.llm import embedding_links

KIND = "vec_id long, embedding array<float>, label int, node string, weight string"


def plain(rows, least=0.9):
    good = {}
    for i, v in rows:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v) and len(v) == 8:
            good[i] = np.array(v, np.float32).astype(float)
    ids = sorted(good)
    units = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    near = units @ units.T >= least
    np.fill_diagonal(near, False)
    root = np.arange(len(ids))
    for _ in ids:
        root = np.minimum(root, np.where(near, root, len(ids)).min(1))
    found = {i: (int(n), ids[r]) for i, n, r in zip(ids, near.sum(1), root, strict=True)}
    return sorted(str((i, *found.get(i, (0, i)), i is not None and found.get(i, (0, i))[1] == i)) for i, _ in rows)


def test_links_and_components(spark):
    rng = np.random.default_rng(8)
    rows, at = [], 0
    for size in [1] * 200 + [2] * 40 + [9] * 6 + [150]:
        centre = rng.standard_normal(8)
        for _ in range(size):
            rows.append((at, (centre + 0.08 * rng.standard_normal(8)).tolist()))
            at += 1
    rows += [(1000 + i, rows[3][1]) for i in range(90)] + [rows[5]] * 3
    rows += [(2000, None), (2001, [0.0] * 8), (2002, [math.nan] + [1.0] * 7), (2003, [math.inf] + [1.0] * 7), (2004, [None] + [1.0] * 7), (2005, []),
             (2006, [1.0, 2.0]), (None, rows[3][1]), (2007, [3e38] * 8), (2008, [1e-38] * 8)]
    df = spark.createDataFrame([(i, v, 0, "n", "w") for i, v in rows], KIND)
    got = embedding_links.near_duplicates(df, leaf=60, trees=12)
    assert sorted(str(tuple(r)) for r in got.collect()) == plain(rows)


def test_large_leaves_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "TILE", 20)
    rng = np.random.default_rng(9)
    rows = [(i, (np.ones(8) + 0.3 * rng.standard_normal(8)).tolist()) for i in range(130)]
    df = spark.createDataFrame([(i, v, 0, "n", "w") for i, v in rows], KIND)
    assert sorted(str(tuple(r)) for r in embedding_links.near_duplicates(df, leaf=60).collect()) == plain(rows)
    assert embedding_links.near_duplicates(df.limit(0)).count() == 0


def test_leaves_stay_small_however_many_vectors_there_are():
    rows = np.random.default_rng(10).standard_normal((20_000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    at, leaves = embedding_links.Forest(rows, 500 / len(rows), trees=2).leaves(rows)
    assert len(np.unique(at)) == len(rows) and np.unique(leaves, return_counts=True)[1].max() <= 1000
