"""Exact quantiles against numpy, with one group that holds most rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from behavio.operators.quantiles import exact_quantiles
from behavio.plans.retention import column_summary

SHARES = {"low": 0.0, "q10": 0.1, "mid": 0.5, "q75": 0.75, "top": 1.0}


def test_quantiles_equal_numpys(spark):
    draw = random.Random(3)
    groups = {"hot": [draw.gauss(0, 9) for _ in range(3000)] + [1.5] * 500, "ties": [2.0] * 9 + [4.0], "one": [7.0], None: [1.0, 2.0, 4.0, 8.0]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double")
    counts = rows.groupBy("k", "v").agg(F.count("*").alias("n"))
    found = {row["k"]: row for row in exact_quantiles(counts, "k", "v", "n", SHARES).collect()}
    assert found.keys() == groups.keys()
    for key, values in groups.items():
        assert [found[key][name] for name in SHARES] == pytest.approx(np.quantile(values, list(SHARES.values())).tolist())
    assert exact_quantiles(counts.limit(0), "k", "v", "n", SHARES).count() == 0


def test_summary_of_measures(spark):
    log = spark.createDataFrame([(10, 5.0), (20, 5.0), (40, None), (0, 1.0)], "video_duration int, video_playback_time double")
    found = {row[0]: tuple(row)[1:] for row in column_summary(log).collect()}
    assert found["video_duration"] == (17.5, 7.5, 15.0, 25.0, 40.0)
    assert found["video_playback_time"] == pytest.approx((11 / 3, 3.0, 5.0, 5.0, 5.0))
    assert found["completion"] == (0.375, 0.3125, 0.375, 0.4375, 0.5)
