"""Cheap whole-log estimates: distinct viewers per creator and completion
quartiles per video, from mergeable sketches (see ``behavio.operators.approx``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from behavio.functions import columns as C
from behavio.operators.approx import approx_distinct, approx_quartiles
from behavio.plans.clean import clean_behavior_log


def approx_creator_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers per non-null creator (exact when small)."""
    log = clean_behavior_log(spark, data_dir)
    return approx_distinct(log, "creator", "uid", "viewers_est")


def approx_completion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of completion per video with a completion."""
    log = clean_behavior_log(spark, data_dir).select("vid", C.completion().alias("completion"))
    return approx_quartiles(log, "vid", "completion")
