"""The busiest ten minutes of every video."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from behavio.plans.clean import clean_behavior_log

SPAN_MS = 600_000


def view_bursts(log: DataFrame, span: int = SPAN_MS) -> DataFrame:
    """``vid, peak_start, peak_events, peak_viewers``: the ``span`` milliseconds in which a video has the most events.

    Spans begin at an event, and the earliest wins a tie.  Time is cut into
    slices as long as a span, so that a span is the end of one slice and the
    beginning of the next.  Both are running sums within a slice, and a slice
    has at most ``span`` different times, however popular a video is.
    """
    events = log.where("behavior_ms is not null").select("vid", F.floor(F.col("behavior_ms") / span).alias("slice"), F.col("behavior_ms").alias("at"))
    # Dealt by slice first, events need not move again to be counted and summed.
    times = events.repartition("vid", "slice").groupBy("vid", "slice", "at").agg(F.count(F.lit(1)).alias("events"))
    to_slice_end = Window.partitionBy("vid", "slice").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    # An end is placed where its span stops, before the events of that very time.
    ends = times.select("vid", (F.col("slice") + 1).alias("slice"), (F.col("at") + span).alias("at"), F.lit(0).alias("events"),
                        F.col("at").alias("start"), F.sum("events").over(to_slice_end).alias("before"))
    from_slice_start = Window.partitionBy("vid", "slice").orderBy("at", F.col("start").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    spans = ends.unionByName(times, allowMissingColumns=True).withColumn("total", F.col("before") + F.sum("events").over(from_slice_start))
    peak = F.max(F.struct(F.col("total"), -F.col("start"))).alias("peak")
    peaks = spans.where("start is not null").groupBy(F.col("vid").alias("video")).agg(peak)
    peaks = peaks.select("video", (-F.col("peak.col2")).alias("peak_start"), F.col("peak.total").alias("peak_events"))
    inside = F.col("vid").eqNullSafe(F.col("video")) & F.col("behavior_ms").between(F.col("peak_start"), F.col("peak_start") + span - 1)
    return log.select("vid", "uid", "behavior_ms").join(peaks, inside).groupBy("vid", "peak_start", "peak_events").agg(
        F.count_distinct("uid").alias("peak_viewers"))


def video_view_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each video had its busiest ten minutes, with how many events and viewers."""
    return view_bursts(clean_behavior_log(spark, data_dir))
