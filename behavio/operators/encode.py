"""Encoders and column-level cleaning operators.

Dictionaries are fitted once over the whole table and applied with joins, so
train and test rows always receive the same codes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from behavio.operators.sequence import numbered

INTEGER_TEXT = r"^-?[0-9]+$"


def fit_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Codes for every distinct value of each column.

    Non-null values get 0..k-1 in ascending order (numeric order when every
    value of the column is an integer, text order otherwise); null gets k.
    Result: ``(column_name, raw_value, code)``, small by construction: one row
    per distinct value of low-cardinality columns.
    """
    values = reduce(
        DataFrame.unionByName,
        [
            df.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value"))
            .distinct()
            for c in columns
        ],
    )
    w_all = Window.partitionBy("column_name")
    numeric = F.min(F.coalesce(F.col("raw_value").rlike(INTEGER_TEXT), F.lit(True))).over(w_all)
    ranked = values.select(
        "column_name",
        "raw_value",
        F.when(numeric, F.col("raw_value").try_cast("decimal(38,0)")).alias("_num"),
    )
    order = Window.partitionBy("column_name").orderBy(
        F.col("raw_value").isNull(), F.col("_num").asc_nulls_last(), F.col("raw_value")
    )
    return ranked.select(
        "column_name", "raw_value", (F.row_number().over(order) - 1).cast("int").alias("code")
    )


def apply_dictionary(df: DataFrame, dictionary: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each column by its code; the column order is kept."""
    out = df
    for c in columns:
        lookup = dictionary.filter(F.col("column_name") == c).select(
            F.col("raw_value").alias(f"_raw_{c}"), F.col("code").alias(f"_code_{c}")
        )
        out = out.join(lookup, F.col(c).cast("string").eqNullSafe(F.col(f"_raw_{c}")), "left")
    return out.select(
        *[F.col(f"_code_{c}").alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def text_codes(df: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Per-column codes by ascending code-point order of exact text; null gets k."""
    dictionary = fit_text_dictionary(df, columns)
    return apply_dictionary(df, dictionary, columns).select(key, *columns)


def fit_text_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Like ``fit_dictionary`` but always in exact text (code-point) order."""
    values = reduce(
        DataFrame.unionByName,
        [
            df.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value"))
            .distinct()
            for c in columns
        ],
    )
    order = Window.partitionBy("column_name").orderBy(
        F.col("raw_value").isNull(), F.col("raw_value").cast("binary")
    )
    return values.select(
        "column_name", "raw_value", (F.row_number().over(order) - 1).cast("int").alias("code")
    )


def one_hot(df: DataFrame, column: str, values: list[str], prefix: str | None = None) -> list[Column]:
    """0/1 columns ``<column>_<value>`` for the given values; null gives zeros."""
    p = prefix or column
    return [
        F.coalesce(F.col(column).eqNullSafe(F.lit(v)).cast("int"), F.lit(0)).alias(f"{p}_{v}")
        for v in values
    ]


def distinct_values(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-null values of a column, each of which is to become a column itself."""
    vals = df.select(F.col(column).cast("string").alias("v")).filter(F.col("v").isNotNull()).distinct().collect()
    return sorted(r["v"] for r in vals)


def quantile_edges(df: DataFrame, column: str) -> DataFrame:
    """One-row table of q1, q2, q3 and the maximum of a column's non-null values.

    Quartiles are exact and linearly interpolated between the two values
    around their rank, which a distributed sort finds.
    """
    places = numbered(df, column)
    n = places.agg(F.count(F.lit(1)).alias("_n"))
    value, place = F.col(column).cast("double"), F.col("position")

    def quartile(share: float) -> Column:
        rank = (F.col("_n") - 1) * share
        low, high = F.max(F.when(place == F.floor(rank), value)), F.max(F.when(place == F.ceil(rank), value))
        return low + (high - low) * F.max(rank - F.floor(rank))

    return places.crossJoin(F.broadcast(n)).agg(
        quartile(0.25).alias("q1"), quartile(0.5).alias("q2"), quartile(0.75).alias("q3"), F.max(column).alias("qmax")
    )


def quantile_band(value: Column, q1: Column, q2: Column, q3: Column, qmax: Column) -> Column:
    """0..3 for (0, q1], (q1, q2], (q2, q3], (q3, max]; null when <= 0 or out of range.

    Intervals are closed on the right; with equal edges the lowest band wins.
    """
    v = value
    return (
        F.when(v.isNull() | (v <= 0), F.lit(None))
        .when(v <= q1, 0)
        .when(v <= q2, 1)
        .when(v <= q3, 2)
        .when(v <= qmax, 3)
        .cast("int")
    )


def constant_columns(df: DataFrame) -> DataFrame:
    """Names of columns holding one value throughout, null counting as a value.

    One aggregate pass: per column the distinct count (capped at 2 via
    min/max) and whether nulls occur.
    """
    aggs = []
    for c in df.columns:
        aggs += [
            F.min(F.col(c)).alias(f"mn_{c}"),
            F.max(F.col(c)).alias(f"mx_{c}"),
            F.count(F.col(c)).alias(f"nn_{c}"),
        ]
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    stats = df.agg(*aggs)
    cols = []
    for i, c in enumerate(df.columns):
        nn = F.col(f"nn_{c}")
        rows = F.col("_rows")
        single = (nn == 0) | ((nn == rows) & F.col(f"mn_{c}").eqNullSafe(F.col(f"mx_{c}")))
        cols.append(F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), single.alias("k")))
    return (
        stats.select(F.explode(F.array(*cols)).alias("s"))
        .filter("s.k")
        .select("s.pos", "s.column_name")
    )


def most_frequent(df: DataFrame, key: str, column: str) -> DataFrame:
    """Per key, the most frequent value of ``column`` (null counts as a value),
    the smallest value winning ties.

    Counting is a two-level aggregation, so a key with a huge share of rows
    is pre-aggregated map-side instead of landing whole in one task.
    """
    counts = df.groupBy(key, column).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(key).agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col(column).alias("v"))).alias("_best")
    )
    return best.select(key, F.col("_best.v").alias(column))
