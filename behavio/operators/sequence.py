"""Ordered per-key sequences: neighbours, gaps, suffix patterns, last rows.

Neighbour values come from ``lag``/``lead`` over one shared window
specification per (key, order), so Spark sorts once per key and evaluates all
neighbour expressions in a single ``Window`` operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_window(key: str | list[str], order: list[str | Column]) -> Window:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(*order)


def previous_where(value: Column, cond: Column, w: Window) -> Column:
    """The latest earlier ``value`` among rows meeting ``cond`` (nulls skipped)."""
    return F.last(F.when(cond, value), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )


def with_gaps(df: DataFrame, key: str, time: str, order: list[str | Column],
              scale: float = 1.0, played: Column | None = None,
              gap_col: str = "gap", played_gap_col: str = "played_gap") -> DataFrame:
    """Adds the gap to the previous row of the same key, in ``time`` units / scale.

    With ``played`` given, also the gap between consecutive rows meeting it
    (null on rows that do not).
    """
    w = ordered_window(key, order)
    t = F.col(time)
    cols = [((t - F.lag(t).over(w)) / scale).alias(gap_col)]
    if played is not None:
        cols.append(F.when(played, (t - previous_where(t, played, w)) / scale).alias(played_gap_col))
    return df.select("*", *cols)


def neighbours(df: DataFrame, key: str, order: list[str | Column], time: str, kind: str) -> DataFrame:
    """Timeline neighbour columns: gap, dwell, their changes and type delta."""
    w = ordered_window(key, order)
    t = F.col(time)
    prev_t = F.lag(t, 1).over(w)
    prev2_t = F.lag(t, 2).over(w)
    next_t = F.lead(t, 1).over(w)
    gap = t - prev_t
    dwell = next_t - t
    prev_gap = prev_t - prev2_t
    return df.select(
        "*",
        gap.alias("gap"),
        dwell.alias("dwell"),
        (gap - prev_gap).alias("gap_change"),
        (dwell - gap).alias("dwell_change"),
        (F.lag(F.col(kind)).over(w) - F.col(kind)).cast("int").alias("type_delta"),
        F.lag(F.col(kind)).over(w).alias("prev_type"),
        (F.max(t).over(Window.partitionBy(key)) - t).alias("to_last"),
    )


def token_contexts(df: DataFrame, key: str, order: list[str | Column], token: str,
                   max_n: int) -> DataFrame:
    """Per row, the tokens ending at it (ctx_1 .. ctx_max_n) and the next token.

    ``ctx_n`` is the text of the n tokens ending at this row, null when fewer
    than n tokens precede it (inclusive), plus ``is_last`` for each key's final row.
    """
    w = ordered_window(key, order)
    tok = F.col(token).cast("string")
    lags = [tok] + [F.lag(tok, i).over(w) for i in range(1, max_n)]
    ctx = []
    for n in range(1, max_n + 1):
        parts = list(reversed(lags[:n]))
        ctx.append(F.when(lags[n - 1].isNotNull(), F.concat_ws(" ", *parts)).alias(f"ctx_{n}"))
    return df.select(
        F.col(key),
        *ctx,
        F.lead(tok, 1).over(w).alias("next_token"),
        F.lead(tok, 1).over(w).isNull().alias("is_last"),
        F.row_number().over(w).alias("pos"),
    )


def suffix_next_rates(df: DataFrame, key: str, order: list[str | Column], token: str,
                      target: str, max_n: int) -> DataFrame:
    """For n = 1..max_n, the rate at which each key's last-n-token context is
    followed by ``target`` over all keys' sequences (overlapping, per key).

    One window pass builds every context; pattern counts are one aggregation
    over (n, context); each key's final contexts join against those counts.
    A key with fewer than n tokens uses its whole sequence as the context.
    """
    ctx = token_contexts(df, key, order, token, max_n)
    stacked = ctx.select(
        key, "next_token", "is_last", "pos",
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("n"), F.col(f"ctx_{n}").alias("context")) for n in range(1, max_n + 1)
        ])).alias("c"),
    ).select(key, "next_token", "is_last", "pos", "c.n", "c.context")
    counts = (
        stacked.filter(F.col("context").isNotNull())
        .groupBy("n", "context")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_if(F.col("next_token") == F.lit(str(target))).alias("hits"),
        )
    )
    # Each key's final context of length n; shorter sequences use their whole text.
    last_rows = ctx.filter("is_last").select(
        key, "pos", *[F.col(f"ctx_{n}") for n in range(1, max_n + 1)]
    )
    finals = last_rows.select(
        key,
        F.explode(F.array(*[
            F.struct(
                F.lit(n).alias("n"),
                F.coalesce(*[F.col(f"ctx_{m}") for m in range(n, 0, -1)]).alias("context"),
                F.least(F.col("pos"), F.lit(n)).alias("n_eff"),
            )
            for n in range(1, max_n + 1)
        ])).alias("f"),
    ).select(key, "f.n", "f.context", "f.n_eff")
    rates = finals.join(
        counts.withColumnRenamed("n", "n_eff"), ["n_eff", "context"], "left"
    ).select(key, "n", F.try_divide(F.col("hits").cast("double"), F.col("occurrences")).alias("rate"))
    return rates.groupBy(key).pivot("n", list(range(1, max_n + 1))).agg(F.first("rate")).select(
        key, *[F.col(str(n)).alias(f"suffix_rate_{n}") for n in range(1, max_n + 1)]
    )


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Each key's first row by ``order`` (then every other column), as an aggregate."""
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"_first.{c}").alias(c) for c in df.columns if c != key])


def group_rank(df: DataFrame, key: str, order: list[str | Column], name: str = "rank",
               ascending: bool = True) -> DataFrame:
    """Zero-based position within the key; ties get different positions."""
    ords = order if ascending else [(F.col(o) if isinstance(o, str) else o).desc() for o in order]
    w = ordered_window(key, ords)
    return df.select("*", (F.row_number().over(w) - 1).cast("int").alias(name))


def numbered(df: DataFrame, column: str, out: str = "position") -> DataFrame:
    """The non-null values of ``column`` with their zero-based position in
    ascending order, from a distributed sort: no task holds all rows."""
    rows = df.select(column).where(F.col(column).isNotNull()).repartitionByRange(column).sortWithinPartitions(column)
    # The id holds the partition above bit 33 and the row within it below.
    # Range bounds are sampled anew by each job, so the sorted rows are kept.
    rows = rows.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    rows = rows.select(column, F.shiftright("_id", 33).alias("_part"), F.col("_id").bitwiseAND((1 << 33) - 1).alias("_row"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return rows.join(F.broadcast(starts), "_part").select(column, (F.col("_start") + F.col("_row")).alias(out))


def spread_gaps(df: DataFrame, key: str, time: str, tiebreak: list[str], flag: Column,
                scale: float = 1.0, span: int = 3_600_000) -> DataFrame:
    """``key``, ``time``, the gap to the key's previous row (``gap``) and, on
    flagged rows, the gap to the key's previous flagged row
    (``played_gap``), in ``(time, *tiebreak)`` order; one row per input row.

    The same values as ``with_gaps``, but windows run over (key, slice of
    ``span`` time units), so a key with a large share of all rows spans many
    tasks.  One extra row opens each slice with the last times before it.
    """
    t = F.col(time)
    # Only what the windows need is shuffled: ``_ft`` is the time of a flagged row.
    events = df.select(key, *tiebreak, F.floor(t / span).alias("_slice"), F.lit(False).alias("_opens"), t.alias("_t"), F.when(flag, t).alias("_ft"))
    ends = events.groupBy(key, "_slice").agg(F.max("_t").alias("_last"), F.max("_ft").alias("_last_flag"))
    before = ordered_window(key, ["_slice"]).rowsBetween(Window.unboundedPreceding, -1)
    openings = ends.select(
        key, "_slice", F.lit(True).alias("_opens"),
        F.max("_last").over(before).alias("_t"), F.max("_last_flag").over(before).alias("_ft"),
    )
    order = ordered_window([key, "_slice"], [F.col("_opens").desc(), "_t", *tiebreak])
    return events.unionByName(openings, allowMissingColumns=True).select(
        key, F.col("_t").alias(time), "_opens",
        ((F.col("_t") - F.lag("_t").over(order)) / scale).alias("gap"),
        ((F.col("_ft") - F.last("_ft", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))) / scale)
        .alias("played_gap"),
    ).where("not _opens").drop("_opens")
