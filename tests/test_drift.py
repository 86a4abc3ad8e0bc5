"""Drift of features against plain medians and shares."""

import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from behavio.plans import drift


def test_drift_equals_plain_shares(spark):
    draw = random.Random(9)
    rows = [(draw.random() < 0.4, draw.choice([None, 1, 2, 3, 50]), draw.gauss(0, 1), None) for _ in range(301)]
    rows = [(a, b, c, 0.5 if a else None) for a, b, c, _ in rows]
    users = spark.createDataFrame(rows, "labelled boolean, few int, many double, one_sided double")
    got = {r.feature: tuple(r)[1:] for r in drift.feature_drift(users, ["few", "many", "one_sided"], F.col("labelled")).collect()}
    for i, name in enumerate(["few", "many"], 1):
        groups = [[r[i] if r[i] is None else round(r[i], 6) for r in rows if r[0] is side] for side in (True, False)]
        known = [[v for v in g if v is not None] for g in groups]
        apart = max(abs(sum(v <= x for v in known[0]) / len(known[0]) - sum(v <= x for v in known[1]) / len(known[1])) for x in known[0] + known[1])
        assert got[name] == pytest.approx((*[g.count(None) / len(g) for g in groups], *map(median, known), apart))
    assert got["one_sided"] == (0.0, 1.0, 0.5, None, None)
    alike = drift.feature_drift(users.where("labelled"), ["few"], F.col("labelled")).first()
    assert alike.unlabelled_missing_share is None and alike.distance is None
