"""Joins between a large table and keyed feature or lookup tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach(spine: DataFrame, table: DataFrame, key: str | list[str], how: str = "left") -> DataFrame:
    """Left-join feature columns onto a spine unique on ``key``.

    Column names other than the key must not collide; the spine keeps its rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    clash = (set(spine.columns) & set(table.columns)) - set(keys)
    if clash:
        raise ValueError(f"columns present on both sides: {sorted(clash)}")
    return spine.join(table, keys, how)


def orphan_rows(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` occurs in no row of ``right``."""
    return left.join(right.select(key).distinct(), key, "left_anti")


def above_mean_flag(items: DataFrame, metrics: list[str], flag_col: str = "is_hot") -> DataFrame:
    """1 when every metric is at least its mean over all items, else 0.

    The means form a one-row table (proven size bound), joined by broadcast;
    a null metric gives 0.
    """
    means = items.agg(*[F.avg(m).alias(f"_mean_{m}") for m in metrics])
    cond = reduce(lambda a, b: a & b, [F.col(m) >= F.col(f"_mean_{m}") for m in metrics])
    return items.crossJoin(F.broadcast(means)).select(
        *items.columns, F.coalesce(cond, F.lit(False)).cast("int").alias(flag_col)
    )


def cohort_mean(users: DataFrame, key: str, attribute: str, features: dict[str, str]) -> DataFrame:
    """Per user, the mean of user-level features over users sharing ``attribute``.

    Cohorts are few and large, so the means are an aggregate joined back;
    a null attribute matches only null.
    """
    means = users.groupBy(F.col(attribute).alias("_attr")).agg(
        *[F.avg(src).alias(out) for out, src in features.items()]
    )
    joined = users.join(means, users[attribute].eqNullSafe(means["_attr"]), "left")
    return joined.select(key, *features.keys())
