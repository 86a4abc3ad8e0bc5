"""Weekly cohorts: how many of the users who started in a week come back later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from behavio.functions.columns import SECONDS_PER_DAY, epoch_day
from behavio.sources.tables import read_table


def weekly_cohorts(actions: DataFrame) -> DataFrame:
    """Per cohort (the week of a user's first action) and later week with actions: users, active users and their share.

    Weeks begin on Monday 00:00 UTC.  Actions are first reduced to one row for
    each user and week, so a very active user costs no more than any other.
    """
    week = F.floor((epoch_day("actionTime") + 3) / 7)  # 1970-01-01 was a Thursday
    active = actions.select("userid", week.alias("week")).distinct()
    first = active.groupBy("userid").agg(F.min("week").alias("cohort"))
    counts = active.join(first, "userid").groupBy("cohort", (F.col("week") - F.col("cohort")).alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    sizes = counts.where("weeks_later = 0").select("cohort", F.col("active_users").alias("cohort_users"))  # all are active in their first week
    return counts.join(sizes, "cohort").select(
        ((F.col("cohort") * 7 - 3) * SECONDS_PER_DAY).cast("long").alias("cohort_week"), F.col("weeks_later").cast("long"),
        "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("active_share"))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts of the users of the app."""
    return weekly_cohorts(read_table(spark, data_dir, "user_action"))
