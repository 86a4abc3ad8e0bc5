"""Exact quantiles of groups of any size, from one sort that many tasks share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(counts: DataFrame, key: str, value: str, weight: str, shares: dict[str, float]) -> DataFrame:
    """Per ``key``, a linearly interpolated quantile for each name and share in ``shares``.

    ``counts`` has each distinct, non-null ``value`` of a key once, with its
    number of rows in ``weight``.  Values are sorted by range; the totals of the
    ranges before, and running totals inside a range, tell which ranks a value
    has.  So no task holds all values of a large group.
    """
    # Range bounds are sampled anew by each job, so the ranges are kept.
    rows = counts.select(F.col(key).alias("_key"), F.col(value).alias("_value"), F.col(weight).alias("_weight"))
    ranges = rows.repartitionByRange("_key", "_value").withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_key", "_part").agg(F.sum("_weight").alias("_total")).select(
        F.col("_key").alias("_of"), F.col("_part").alias("_range"),
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"),
        F.sum("_total").over(Window.partitionBy("_key")).alias("_size"),
    )
    so_far = Window.partitionBy("_key", "_part").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranges.withColumn("_until", F.sum("_weight").over(so_far)).join(
        starts, F.col("_key").eqNullSafe(F.col("_of")) & (F.col("_part") == F.col("_range")))
    end = F.col("_start") + F.col("_until")

    def at(rank):
        return F.max(F.when((rank < end) & (rank >= end - F.col("_weight")), F.col("_value")))

    places = {name: F.lit(share) * (F.col("_size") - 1) for name, share in shares.items()}
    found = placed.groupBy("_key", "_size").agg(
        *(at(F.floor(place)).alias(f"_low_{name}") for name, place in places.items()),
        *(at(F.ceil(place)).alias(f"_high_{name}") for name, place in places.items()))
    return found.select(F.col("_key").alias(key), *(
        F.when(F.col(f"_low_{name}") == F.col(f"_high_{name}"), F.col(f"_low_{name}"))
        .otherwise((F.ceil(place) - place) * F.col(f"_low_{name}") + (place - F.floor(place)) * F.col(f"_high_{name}")).alias(name)
        for name, place in places.items()))
