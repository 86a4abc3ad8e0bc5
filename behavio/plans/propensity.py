"""Order-propensity features: one row per user of the travel data.

Inputs are the six travel tables (label spine, profile, app actions, order
history, comments, external features).  Exact repeated rows are copies and are
removed on read.  Orders are merged into the action log as actions of type
``orderType + 10``, giving each user one timeline ordered by time, then type.

Blocks aggregate per user and are left-joined to the label spine; a user
without qualifying rows gets 0 (and an undefined statistic is 0) unless the
block says otherwise.  All neighbour quantities (gap, dwell, previous type)
come from one window specification over the timeline.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from behavio.functions import columns as C
from behavio.operators.encode import distinct_values, one_hot, text_codes
from behavio.operators.relate import orphan_rows
from behavio.operators.sequence import group_rank, neighbours, ordered_window, suffix_next_rates
from behavio.sources.tables import read_order_tables

# Destination values counted per user (exact text).
COUNTRIES = ["Japan", "United States", "Australia", "Singapore", "Thailand"]
CONTINENTS = ["Asia", "Europe", "Oceania", "North America"]
# Look-back horizons in seconds before the user's last action.
HORIZONS = [600, 1800, 3600, 36000, 100000, 100000000]
FUNNEL_TYPES = [5, 6, 7]
UNSEEN = 100000  # value for "type never seen" in recency-style features
ORDER_TYPE_OFFSET = 10
PAY_ACTION = 8
SUFFIX_LENGTHS = 8


class OrderTables:
    """The de-duplicated travel tables and the merged timeline."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.t = tables
        self.future = tables["order_future"]
        self.profile = tables["user_profile"]
        self.action = tables["user_action"]
        self.history = tables["order_history"]
        self.comment = tables["user_comment"]
        self.extra = tables["user_extra"]
        self._timeline = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "OrderTables":
        return cls(read_order_tables(spark, data_dir))

    def spine(self) -> DataFrame:
        return self.future.select("userid").distinct()

    def timeline(self) -> DataFrame:
        """Actions plus orders as type ``orderType + 10``, one row per distinct event."""
        if self._timeline is None:
            orders = self.history.select(
                "userid",
                (F.col("orderType") + ORDER_TYPE_OFFSET).cast("int").alias("actionType"),
                F.col("orderTime").alias("actionTime"),
            )
            self._timeline = self.action.select("userid", "actionType", "actionTime").unionByName(orders).distinct()
        return self._timeline

    def timeline_neighbours(self) -> DataFrame:
        return neighbours(
            self.timeline(), "userid", [F.col("actionTime"), F.col("actionType")], "actionTime", "actionType"
        )

    def zero_filled(self, table: DataFrame, zero: dict[str, Column] | None = None) -> DataFrame:
        """Left-join a per-user table to the spine and fill every gap with 0."""
        joined = self.spine().join(table, "userid", "left")
        cols = []
        for c in table.columns:
            if c == "userid":
                continue
            dtype = dict(table.dtypes)[c]
            fill = F.lit(0.0) if dtype in ("double", "float") else F.lit(0)
            if zero and c in zero:
                fill = zero[c]
            cols.append(F.coalesce(F.col(c), fill).cast(dtype).alias(c))
        return joined.select("userid", *cols)


# ---------------------------------------------------------------------------
# Blocks
# ---------------------------------------------------------------------------


def profile_block(o: OrderTables) -> DataFrame:
    """Spine with split, label (-1 for test users) and text-ordered profile codes."""
    future = o.future.dropDuplicates(["userid"])
    codes = text_codes(o.profile, ["gender", "province", "age"], "userid")
    base = future.select(
        "userid", "split",
        F.when(F.col("split") == "test", F.lit(-1)).otherwise(F.col("orderType")).cast("int").alias("label"),
    )
    return base.join(codes, "userid", "left").select(
        "userid", "split", "label",
        F.col("gender").alias("gender_code"),
        F.col("province").alias("province_code"),
        F.col("age").alias("age_code"),
    )


def order_history_block(o: OrderTables) -> DataFrame:
    h = o.history
    w = ordered_window("userid", [F.col("orderTime"), F.col("orderid")])
    flagged = h.select(
        "*", (F.col("orderid") < F.lag("orderid").over(w)).alias("_inv")
    )
    per_user = flagged.groupBy("userid").agg(
        F.count_if(F.col("_inv")).alias("order_inversions"),
        F.count(F.lit(1)).alias("history_count"),
        F.min("orderTime").alias("first_order_time"),
        F.max("orderTime").alias("last_order_time"),
        F.sum("orderType").cast("long").alias("order_type_sum"),
        F.stddev_samp(F.col("userid").cast("double") / F.col("orderid").cast("double")).alias("uo_ratio_std"),
    )
    return o.zero_filled(per_user)


def destination_block(o: OrderTables) -> DataFrame:
    h = o.history
    aggs = [F.count_if(F.col("country") == v).alias(f"{C.snake_case(v)}_count") for v in COUNTRIES]
    aggs += [F.count_if(F.col("continent") == v).alias(f"{C.snake_case(v)}_count") for v in CONTINENTS]
    return o.zero_filled(h.groupBy("userid").agg(*aggs))


def comment_block(o: OrderTables) -> DataFrame:
    c = o.comment
    ratings = c.groupBy("userid").agg(
        F.min("rating").alias("rating_min"), F.count("rating").alias("rating_count")
    )
    orphans = orphan_rows(c, o.history, "orderid").groupBy("userid").agg(
        F.count(F.lit(1)).alias("orphan_count"), F.avg("orderid").alias("orphan_orderid_mean")
    )
    latest = o.history.groupBy("userid").agg(F.max("orderid").alias("orderid_max"))
    filled = o.zero_filled(ratings.join(orphans, "userid", "full").join(latest, "userid", "full"))
    return filled.select(
        "userid", "rating_min", "rating_count", "orphan_count", "orphan_orderid_mean", "orderid_max",
        (F.col("orphan_orderid_mean") - F.col("orderid_max")).alias("orphan_minus_max"),
    )


def trailing_window_block(o: OrderTables) -> DataFrame:
    tl = o.timeline()
    last = tl.groupBy("userid").agg(F.max("actionTime").alias("_L"))
    with_last = tl.join(last, "userid")
    aggs = []
    for t in FUNNEL_TYPES:
        for h in HORIZONS:
            aggs.append(
                F.count_if((F.col("actionType") == t) & ((F.col("_L") - F.col("actionTime")) < h))
                .alias(f"t{t}_within_{h}")
            )
    return o.zero_filled(with_last.groupBy("userid").agg(*aggs))


def _stat_aggs(prefix: str, value: Column, median: bool) -> list[Column]:
    out = [F.avg(value).alias(f"{prefix}_mean")]
    if median:
        out.append(F.median(value).alias(f"{prefix}_median"))
    out += [
        F.max(value).cast("double").alias(f"{prefix}_max"),
        F.min(value).cast("double").alias(f"{prefix}_min"),
        F.stddev_samp(value).alias(f"{prefix}_std"),
    ]
    return out


def type_timing_block(o: OrderTables) -> DataFrame:
    nb = o.timeline_neighbours()
    aggs = []
    for t in FUNNEL_TYPES:
        is_t = F.col("actionType") == t
        aggs += _stat_aggs(f"t{t}_dwell", F.when(is_t, F.col("dwell")), True)
        aggs += _stat_aggs(f"t{t}_gap", F.when(is_t, F.col("gap")), True)
        aggs += [
            F.min(F.when(is_t, F.col("actionTime"))).alias(f"t{t}_first"),
            F.max(F.when(is_t, F.col("actionTime"))).alias(f"t{t}_last"),
        ]
    is_10 = F.col("actionType") == ORDER_TYPE_OFFSET
    aggs += _stat_aggs("t10_dwell", F.when(is_10, F.col("dwell")), False)
    aggs += _stat_aggs("t10_gap", F.when(is_10, F.col("gap")), False)
    return o.zero_filled(nb.groupBy("userid").agg(*aggs))


def funnel_block(timing: DataFrame) -> DataFrame:
    cols = []
    for a in (6, 7):
        last_d = (F.col(f"t{a}_last") - F.col("t5_last")).cast("long")
        first_d = (F.col(f"t{a}_first") - F.col("t5_first")).cast("long")
        cols += [
            last_d.alias(f"last_{a}_minus_5"),
            first_d.alias(f"first_{a}_minus_5"),
            C.safe_ratio(last_d, first_d).alias(f"ratio_{a}_5"),
            (last_d - first_d).alias(f"diff_{a}_5"),
        ]
    return timing.select("userid", *cols)


def type_profile_block(o: OrderTables, timing: DataFrame) -> DataFrame:
    nb = o.timeline_neighbours()
    types = list(range(1, 12))
    aggs = [F.count(F.lit(1)).alias("_n"), F.max("actionTime").alias("_L")]
    for t in types:
        aggs.append(F.count_if(F.col("actionType") == t).alias(f"_c{t}"))
        aggs.append(F.max(F.when(F.col("actionType") == t, F.col("actionTime"))).alias(f"_last{t}"))
    for t in range(1, 7):
        latest = F.max_by(
            F.struct(F.col("dwell").alias("d"), F.col("gap").alias("g")),
            F.when(F.col("actionType") == t, F.col("actionTime")),
        )
        aggs.append(latest.alias(f"_lat{t}"))
    per_user = nb.groupBy("userid").agg(*aggs)
    u = F.lit(UNSEEN).cast("long")
    cols = [F.coalesce(F.try_divide(F.col(f"_c{t}").cast("double"), F.col("_n")), F.lit(0.0)).alias(f"share_{t}")
            for t in types]
    since = {t: F.coalesce(F.col("_L") - F.col(f"_last{t}"), u) for t in types}
    cols += [since[t].cast("long").alias(f"since_{t}") for t in types]
    cols += [
        (since[5] - since[6]).cast("long").alias("since_5_minus_6"),
        (since[1] - since[5]).cast("long").alias("since_1_minus_5"),
        (since[1] - since[7]).cast("long").alias("since_1_minus_7"),
    ]
    for t in range(1, 7):
        cols.append(F.coalesce(F.col(f"_lat{t}.d"), u).cast("long").alias(f"last_dwell_{t}"))
        cols.append(F.coalesce(F.col(f"_lat{t}.g"), u).cast("long").alias(f"last_gap_{t}"))
    shaped = o.spine().join(per_user, "userid", "left").select("userid", *cols)
    out = shaped.join(timing.select("userid", "t6_dwell_mean"), "userid", "left")
    return out.select(
        *shaped.columns,
        C.safe_ratio("last_dwell_6", "t6_dwell_mean").alias("last6_dwell_ratio"),
    )


def activity_clock_block(o: OrderTables) -> DataFrame:
    tl = o.timeline()
    per_user = tl.groupBy("userid").agg(
        F.min("actionTime").alias("first_time"),
        F.max("actionTime").alias("last_time"),
        F.count(F.lit(1)).alias("action_count"),
    )
    lt = F.col("last_time")
    tm_hour = C.utc_hour(lt) + C.utc_minute(lt) / 60.0
    tm_day = C.utc_day(lt) + C.utc_hour(lt) / 24.0
    clock = per_user.select(
        "userid", "first_time", "last_time", "action_count",
        *C.calendar_parts(lt),
        tm_hour.alias("tm_hour"),
        F.sin(C.hour_angle(tm_hour)).alias("hour_sin"),
        F.cos(C.hour_angle(tm_hour)).alias("hour_cos"),
        tm_day.alias("tm_day"),
        F.sin(C.day_angle(tm_day)).alias("day_sin"),
        F.cos(C.day_angle(tm_day)).alias("day_cos"),
    )
    parts = ["month", "day", "weekday", "hour", "minute", "second"]
    orders = o.history.select("userid", *C.calendar_parts(F.col("orderTime"), prefix="o_"))
    matched = orders.join(clock.select("userid", *parts), "userid").groupBy("userid").agg(
        *[F.count_if(F.col(f"o_{p}") == F.col(p)).alias(f"orders_same_{p}") for p in parts]
    )
    joined = o.spine().join(clock, "userid", "left").join(matched, "userid", "left")
    clock_cols = [c for c in clock.columns if c not in ("userid", "first_time", "last_time", "action_count")]
    return joined.select(
        "userid", "first_time", "last_time",
        F.coalesce(F.col("action_count"), F.lit(0)).cast("long").alias("action_count"),
        *clock_cols,
        *[F.coalesce(F.col(f"orders_same_{p}"), F.lit(0)).cast("long").alias(f"orders_same_{p}") for p in parts],
    )


def sequence_block(o: OrderTables) -> DataFrame:
    tl = o.timeline()
    rates = suffix_next_rates(
        tl, "userid", [F.col("actionTime"), F.col("actionType")], "actionType", str(PAY_ACTION), SUFFIX_LENGTHS
    )
    dwell = o.timeline_neighbours().groupBy("userid").agg(F.avg("dwell").alias("mean_dwell"))
    return o.spine().join(rates, "userid", "left").join(dwell, "userid", "left").select(
        "userid", *[f"suffix_rate_{n}" for n in range(1, SUFFIX_LENGTHS + 1)], "mean_dwell"
    )


def feature_table(o: OrderTables, store=lambda name, table: table) -> DataFrame:
    """All ten blocks plus the external features, one row per spine user.

    ``store(name, table)`` may keep a block and return the stored copy.  Without
    it, the tasks that join the blocks also hold what all of them sort and sum.
    """
    timing = store("timing", type_timing_block(o))
    blocks = {
        "order_history": order_history_block(o), "destination": destination_block(o), "comment": comment_block(o),
        "trailing_window": trailing_window_block(o), "timing": timing, "funnel": funnel_block(timing),
        "type_profile": type_profile_block(o, timing), "activity_clock": activity_clock_block(o), "sequence": sequence_block(o),
    }
    t = store("profile", profile_block(o))
    for name, block in blocks.items():
        t = t.join(block if block is timing else store(name, block), "userid", "left")
    t = t.join(o.extra.dropDuplicates(["userid"]), "userid", "left")
    return t


# ---------------------------------------------------------------------------
# Timeline queries
# ---------------------------------------------------------------------------


def timeline_frame(o: OrderTables) -> DataFrame:
    nb = o.timeline_neighbours()
    return nb.select("userid", "actionType", "actionTime", "gap", "dwell", "gap_change", "dwell_change",
                     "type_delta", "to_last")


def calendar_frame(o: OrderTables) -> DataFrame:
    a = o.action
    t = F.col("actionTime")
    tm_hour = C.utc_hour(t) + C.utc_minute(t) / 60.0
    return a.select(
        "userid", "actionType", "actionTime",
        F.timestamp_seconds(t).alias("action_date"),
        *C.calendar_parts(t),
        tm_hour.alias("tm_hour"),
        F.sin(C.hour_angle(tm_hour)).alias("hour_sin"),
        F.cos(C.hour_angle(tm_hour)).alias("hour_cos"),
    )


def visit_frame(action: DataFrame) -> DataFrame:
    """Visits of each user, cut at pauses of more than 1800 seconds, and how
    far towards booking (types 5 to 7) and payment (8) each one got.

    A session window ends its gap after the last action; half a second more
    keeps a pause of exactly 1800 seconds inside the visit.
    """
    time, kind = F.col("actionTime"), F.col("actionType")
    visit = F.session_window(F.timestamp_seconds(time), "1800500 milliseconds")
    return action.distinct().groupBy("userid", visit).agg(
        F.min(time).alias("visit_start"), F.max(time).alias("visit_end"), F.count("*").alias("action_count"),
        F.max(F.when(kind.between(5, 8), kind)).cast("int").alias("deepest_step"),
        (F.min(F.when(kind == 8, time)) - F.min(time)).alias("seconds_to_payment"),
    ).drop("session_window")


def sequence_string_frame(o: OrderTables) -> DataFrame:
    """Per user, the timeline's action types in order as one text."""
    tl = o.timeline()
    per_user = tl.groupBy("userid").agg(
        F.sort_array(F.collect_list(F.struct("actionTime", "actionType"))).alias("_ev")
    )
    tokens = F.transform(F.col("_ev"), lambda e: e["actionType"].cast("string"))
    return per_user.select("userid", F.array_join(tokens, " ").alias("sequence"),
                           F.size(tokens).cast("long").alias("length"))


def circular_frame(o: OrderTables) -> DataFrame:
    a = o.action
    t = F.col("actionTime")
    ang = C.hour_angle(C.utc_hour(t) + C.utc_minute(t) / 60.0)
    aggs = []
    for k in FUNNEL_TYPES:
        is_k = F.col("actionType") == k
        aggs += [F.avg(F.when(is_k, F.sin(ang))).alias(f"_s{k}"), F.avg(F.when(is_k, F.cos(ang))).alias(f"_c{k}")]
    per_user = a.groupBy("userid").agg(*aggs)
    cols = []
    for k in FUNNEL_TYPES:
        s, c = F.col(f"_s{k}"), F.col(f"_c{k}")
        base = F.atan(s / c)
        cols += [
            (s * s + c * c).alias(f"t{k}_concentration"),
            F.when(c > 0, base).when(c < 0, base + F.lit(math.pi)).alias(f"t{k}_mean_angle"),
        ]
    return o.spine().join(per_user, "userid", "left").select("userid", *cols)


def transition_frame(o: OrderTables) -> DataFrame:
    nb = o.timeline_neighbours()
    per_user = nb.groupBy("userid").agg(
        F.count_if((F.col("actionType") == 6) & (F.col("prev_type") == 7) & (F.col("dwell") < 1000))
        .alias("count_7_to_6")
    )
    return o.zero_filled(per_user)


def order_gap_frame(o: OrderTables) -> DataFrame:
    points = o.history.select("userid", F.col("orderTime").alias("point")).unionByName(
        o.action.groupBy("userid").agg(F.max("actionTime").alias("point"))
    ).distinct()
    w = ordered_window("userid", [F.col("point")])
    return points.select("userid", "point", (F.col("point") - F.lag("point").over(w)).alias("gap"))


def order_rank_frame(o: OrderTables) -> DataFrame:
    h = o.history.select("userid", "orderid", "orderTime")
    asc = group_rank(h, "userid", [F.col("orderTime"), F.col("orderid")], "order_rank")
    return group_rank(asc, "userid", ["orderTime", "orderid"], "order_rank_desc", ascending=False)


def last_two_frame(o: OrderTables) -> DataFrame:
    tl = o.timeline()
    w = ordered_window("userid", [F.col("actionTime").desc(), F.col("actionType").desc()])
    last2 = tl.select("*", F.row_number().over(w).alias("_r")).filter(F.col("_r") <= 2)
    per_user = last2.groupBy("userid").agg(F.min("actionTime").alias("time_2"))
    t = F.col("time_2")
    return per_user.select("userid", "time_2", C.utc_hour(t).alias("hour_2"),
                           C.utc_minute(t).alias("minute_2"), C.utc_second(t).alias("second_2"))


def one_hot_frame(o: OrderTables) -> DataFrame:
    p = o.profile
    cols = []
    for c in ["gender", "age"]:
        cols += one_hot(p, c, distinct_values(p, c))
    return p.select("userid", *cols)


def fold_frame(o: OrderTables, k: int = 5, seed: int = 2017) -> DataFrame:
    from behavio.plans.models import hash_fold

    users = o.future.filter(F.col("split") == "train").select("userid").distinct()
    return users.select("userid", hash_fold(F.col("userid"), k, seed).alias("fold"))


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------


def _tables(spark, data_dir) -> OrderTables:
    return OrderTables.read(spark, data_dir)


def profile_features(spark, data_dir):
    return profile_block(_tables(spark, data_dir))


def order_history_features(spark, data_dir):
    return order_history_block(_tables(spark, data_dir))


def destination_counts(spark, data_dir):
    return destination_block(_tables(spark, data_dir))


def comment_features(spark, data_dir):
    return comment_block(_tables(spark, data_dir))


def trailing_window_counts(spark, data_dir):
    return trailing_window_block(_tables(spark, data_dir))


def type_timing_features(spark, data_dir):
    return type_timing_block(_tables(spark, data_dir))


def funnel_timing_features(spark, data_dir):
    return funnel_block(type_timing_block(_tables(spark, data_dir)))


def type_profile_features(spark, data_dir):
    o = _tables(spark, data_dir)
    return type_profile_block(o, type_timing_block(o))


def activity_clock_features(spark, data_dir):
    return activity_clock_block(_tables(spark, data_dir))


def sequence_features(spark, data_dir):
    return sequence_block(_tables(spark, data_dir))


def orphan_comments(spark, data_dir):
    o = _tables(spark, data_dir)
    return orphan_rows(o.comment, o.history, "orderid").select(
        "userid", "orderid", "rating", "tags", "commentsKeyWords"
    )


def action_timeline(spark, data_dir):
    return timeline_frame(_tables(spark, data_dir))


def action_calendar(spark, data_dir):
    return calendar_frame(_tables(spark, data_dir))


def action_sequence_string(spark, data_dir):
    return sequence_string_frame(_tables(spark, data_dir))


def circular_time_stats(spark, data_dir):
    return circular_frame(_tables(spark, data_dir))


def transition_counts(spark, data_dir):
    return transition_frame(_tables(spark, data_dir))


def order_time_gaps(spark, data_dir):
    return order_gap_frame(_tables(spark, data_dir))


def order_rank(spark, data_dir):
    return order_rank_frame(_tables(spark, data_dir))


def last_n_actions(spark, data_dir):
    return last_two_frame(_tables(spark, data_dir))


def profile_one_hot(spark, data_dir):
    return one_hot_frame(_tables(spark, data_dir))


def kfold_assign(spark, data_dir):
    return fold_frame(_tables(spark, data_dir))


def order_feature_table(spark, data_dir):
    """The wide table, stored once and written as train and test CSV tables."""
    from behavio.session import input_fingerprint, run_dir
    from behavio.sources.store import materialize, write_csv
    from behavio.sources.tables import ORDER_SCHEMAS, table_path

    fp = "-".join(input_fingerprint(spark, table_path(data_dir, n)) for n in sorted(ORDER_SCHEMAS))
    import hashlib

    fp = hashlib.sha1(fp.encode()).hexdigest()[:16]
    blocks = run_dir(spark, "order_blocks")

    def store(name: str, block: DataFrame) -> DataFrame:
        block.write.parquet(f"{blocks}/{name}")
        return spark.read.parquet(f"{blocks}/{name}")

    table = materialize(
        spark, "order_features", fp, lambda: {"table": feature_table(_tables(spark, data_dir), store)}, ["table"]
    )["table"]
    out = run_dir(spark, "order_features")
    write_csv(table.filter(F.col("split") == "train").drop("split"), f"{out}/train")
    write_csv(table.filter(F.col("split") == "test").drop("split"), f"{out}/test")
    return table


def booking_visits(spark, data_dir):
    return visit_frame(_tables(spark, data_dir).action)
