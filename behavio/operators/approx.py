"""Sketch-based estimates over the whole log.

Both estimates are partial aggregates: every task folds its rows into a small
sketch and only sketches are shuffled, so a video or creator holding a large
share of all rows costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A theta sketch keeps up to 2**14 hashes: counts below that are exact, larger
# ones have a relative standard deviation of 0.8%.
SKETCH_BITS = 14
# Quantile sketch accuracy: rank error at most n / accuracy (exact under it).
QUANTILE_ACCURACY = 1000


def approx_distinct(df: DataFrame, key: str, value: str, out: str = "distinct_est") -> DataFrame:
    """Per non-null ``key``, an estimate of the distinct non-null ``value`` count, in one pass."""
    sketch = F.theta_sketch_agg(value, SKETCH_BITS)
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.round(F.theta_sketch_estimate(sketch)).cast("bigint").alias(out)
    )


def approx_quartiles(df: DataFrame, key: str, value: str,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per ``key``: count of non-null ``value`` and its approximate quartiles.

    Each quartile is a value of the group whose rank is within ``n/accuracy``
    of the exact one, so groups under ``accuracy`` values get exact ranks.
    """
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    agg = df.filter(F.col(value).isNotNull()).groupBy(key).agg(
        F.count(value).alias("n"), q.alias("_q")
    )
    return agg.select(
        key, "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )
