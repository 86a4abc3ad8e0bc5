"""Whether the users to be predicted resemble those a model learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from behavio.plans.retention import LABEL, RATE_ATTRIBUTES, retention_feature_table
from behavio.session import work_dir

GROUPS = ["labelled", "unlabelled"]


def feature_drift(features: DataFrame, names: list[str], labelled: Column) -> DataFrame:
    """Per feature and group of users: the share without a value and the median; and the distance between the groups.

    The distance is the largest difference between the groups' shares of values
    up to any number (Kolmogorov-Smirnov).  Users are first counted by feature
    and value.  The counts are sorted by range and summed up range by range, so
    a feature with very many values fills many tasks.
    """
    context = features.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_dir(features.sparkSession))
    values = features.select(labelled.alias("in_labelled"), *[F.bround(F.col(c).cast("double"), 6).alias(c) for c in names]).unpivot("in_labelled", names, "feature", "value")
    counts = values.groupBy("feature", "value").agg(F.count_if("in_labelled").alias("labelled"), F.count_if(~F.col("in_labelled")).alias("unlabelled"))
    counts = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).checkpoint()

    known = F.col("value").isNotNull()
    users = counts.groupBy("feature").agg(*[f(F.when(condition, F.col(g))).alias(f"{g}_{name}")
                                            for g in GROUPS for f, condition, name in ((F.sum, known, "known"), (F.sum, ~known, "missing"))])
    users = users.na.fill(0)
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.where(known).groupBy("feature", "part").agg(*[F.sum(g).alias(g) for g in GROUPS])
    before = before.select("feature", "part", *[F.coalesce(F.sum(g).over(earlier), F.lit(0)).alias(f"{g}_before") for g in GROUPS])
    so_far = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    sums = counts.where(known).join(before, ["feature", "part"]).select("feature", "value", *[(F.col(f"{g}_before") + F.sum(g).over(so_far)).alias(g) for g in GROUPS])

    def median(group: str) -> Column:
        """Of the two middle values; they are one if their number is odd."""
        twice, number = 2 * F.col(group), F.col(f"{group}_known")
        return F.when(F.max(number) > 0, (F.min(F.when(twice >= number, F.col("value"))) + F.min(F.when(twice > number, F.col("value")))) / 2)

    shares = [F.try_divide(F.col(g), F.col(f"{g}_known")) for g in GROUPS]
    found = sums.join(users, "feature").groupBy("feature").agg(*[median(g).alias(f"{g}_median") for g in GROUPS], F.max(F.abs(shares[0] - shares[1])).alias("distance"))
    missing = [F.try_divide(F.col(f"{g}_missing"), F.col(f"{g}_known") + F.col(f"{g}_missing")).alias(f"{g}_missing_share") for g in GROUPS]
    return users.join(found, "feature", "left").select("feature", *missing, *[f"{g}_median" for g in GROUPS], "distance")


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature by feature, labelled users against those still to be predicted."""
    table = retention_feature_table(spark, data_dir).drop(*RATE_ATTRIBUTES.values()).where(F.col(LABEL).isNull() | F.col(LABEL).isin(0, 1))
    return feature_drift(table, [c for c in table.columns if c not in ("uid", LABEL)], F.col(LABEL).isNotNull())
