"""Top-k search against the scores of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from behavio.llm import vector_search


@pytest.mark.parametrize("page", [2048, 15])
def test_results_are_exact(spark, monkeypatch, page):
    monkeypatch.setattr(vector_search, "PAGE", page)
    rng = np.random.default_rng(page)
    values = np.concatenate([rng.standard_normal((200, 6)), rng.standard_normal((1, 6)) + 0.01 * rng.standard_normal((80, 6)), np.tile(rng.standard_normal(6), (60, 1)), np.zeros((10, 6))])
    rows = list(enumerate(rng.permutation(values).tolist()))
    rows += rows[:20] + [(400, None), (410, [None] * 6), (420, [math.nan] * 6), (430, [math.inf] * 6), (440, [1.0]), (450, []), (None, [1.0] * 6), (460, [100.0] * 6)]
    df = spark.createDataFrame([(i, v, "p", 1) for i, v in rows], "vec_id long, embedding array<double>, page string, rank int")
    got = vector_search.top_k(df, F.col("vec_id") % 10 == 0).collect()

    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_large_components(spark):
    """Scores of up to 63 bits are exact; what could exceed them takes no part."""
    rng = np.random.default_rng(5)
    rows = [(i, v) for i, v in enumerate(rng.standard_normal((150, 3)).tolist())]
    rows += [(200, [1.0, 1.0, 0.5]), (201, [40000.0, 1.0, 3.0]), (202, [-4e6, 4e6 + 0.37, 5.0]), (210, [4e6, 3e6, 0.1])]
    df = spark.createDataFrame([*rows, (220, [1e12, 1.0, 1.0])], "vec_id long, embedding array<double>")
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    want = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, vector_search.top_k(df, F.col("vec_id") % 10 == 0).collect())) == sorted(want)


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<float>")
    got = vector_search.top_k(df, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 256 * 128 + 512 * 128)]
    assert vector_search.top_k(df.limit(1), F.col("vec_id") == 0).count() == 0
    assert vector_search.top_k(df.limit(0), F.col("vec_id") == 0).count() == 0
