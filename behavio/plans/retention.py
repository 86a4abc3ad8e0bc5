"""Retention features: one row per user from the cleaned impression log.

Design
------
* Every per-user statistic that is a plain aggregate lives in one
  ``groupBy("uid").agg(...)`` (``user_stats``).  Each feature block is a
  projection of it, so Catalyst prunes the aggregates a block does not use and
  the flagship table pays for a single shuffle of the log by user.
* Distinct counts of high-cardinality values (creators, tags) are two-level
  aggregations (first by (uid, value), then by uid), which pre-aggregate
  map-side and never hold one user's values in one buffer.  So are those of
  coded categories: sets of values would make Spark sort all rows of a task.
* Video and creator tables are aggregated from (vid, uid) and (creator, uid)
  pairs, joined back to users through those pairs rather than through the
  raw log, so the one very popular video never forms a giant join key.
* Global thresholds (means over items, quartile edges, the last observed day)
  are one-row tables joined by broadcast.

Null policy (as the retention blocks require): statistics skip nulls, and a
statistic with no qualifying value is null, counts included.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from behavio.functions import columns as C
from behavio.operators.encode import quantile_band, quantile_edges
from behavio.operators.quantiles import exact_quantiles
from behavio.operators.relate import above_mean_flag, cohort_mean
from behavio.operators.sequence import first_per_key, spread_gaps
from behavio.plans.clean import clean_behavior_log

BEHAVIOURS = ["show", "click", "like", "comment", "forward"]
BANDS = {
    "le30": lambda c: c <= 0.3,
    "gt30": lambda c: c > 0.3,
    "gt50": lambda c: c > 0.5,
    "gt70": lambda c: c > 0.7,
}
RATE_ATTRIBUTES = {
    "installation_channel": "channel_rate_mean",
    "action_hour": "hour_rate_mean",
    "action_day": "day_rate_mean",
    "classification": "class_rate_mean",
    "education": "education_rate_mean",
    "age": "age_rate_mean",
}
LABEL = "whether_to_keep"


def nz(c: Column) -> Column:
    """A count where 0 means no qualifying row, turned into null."""
    return F.nullif(c, F.lit(0)).cast("long")


def ratio(a: str | Column, b: str | Column) -> Column:
    return C.rounded_ratio(a, b)


# ---------------------------------------------------------------------------
# Prepared log and shared aggregates
# ---------------------------------------------------------------------------


def as_of_date(log: DataFrame) -> DataFrame:
    """One-row table with the last observed UTC date of the log."""
    return log.agg(F.max(C.utc_date(F.floor(F.col("behavior_ms") / 1000))).alias("as_of"))


def prepare(log: DataFrame) -> DataFrame:
    """The cleaned log with the per-row quantities the blocks aggregate."""
    secs = F.floor(F.col("behavior_ms") / 1000)
    up = F.unix_seconds(F.col("upload_ts"))
    with_as_of = log.crossJoin(F.broadcast(as_of_date(log)))
    bdate = C.utc_date(secs)
    return with_as_of.select(
        "*",
        C.played().alias("played"),
        C.completion().alias("comp"),
        bdate.alias("bdate"),
        F.datediff(F.col("as_of"), bdate).alias("atd"),
        F.datediff(F.col("as_of"), C.utc_date(up)).alias("utd"),
        ((secs - up) / 86400.0).alias("aud"),
    )


def _when_played(c: str | Column) -> Column:
    return F.when(F.col("played"), C.col(c))


def user_aggregates() -> list[Column]:
    """All plain per-user aggregates over the prepared log."""
    p = F.col("played")
    comp = F.col("comp")
    aggs = [
        F.count(F.lit(1)).alias("event_count"),
        nz(F.count_if(p)).alias("played_count"),
        F.avg("atd").alias("action_time_delta_mean"),
        F.stddev_samp("atd").alias("action_time_delta_std"),
        F.avg("utd").alias("upload_time_delta_mean"),
        F.stddev_samp("utd").alias("upload_time_delta_std"),
        F.avg("aud").alias("action_upload_days_mean"),
        F.stddev_samp("aud").alias("action_upload_days_std"),
        F.avg(_when_played("aud")).alias("action_upload_days_mean_played"),
        F.stddev_samp(_when_played("aud")).alias("action_upload_days_std_played"),
        F.avg(comp).alias("completion_mean"),
        F.stddev_samp(comp).alias("completion_std"),
        F.avg(_when_played(comp)).alias("completion_mean_played"),
        F.stddev_samp(_when_played(comp)).alias("completion_std_played"),
        F.sum("video_duration").cast("long").alias("duration_sum"),
        F.sum(_when_played("video_duration")).cast("long").alias("duration_sum_played"),
        F.sum("video_playback_time").alias("playback_sum"),
        nz(F.count_if(F.col("video_playback_time") == 0)).alias("zero_play_count"),
        F.min("action_hour").alias("hour_min"),
        F.max("action_hour").alias("hour_max"),
        F.min(_when_played("action_hour")).alias("hour_min_played"),
        F.max(_when_played("action_hour")).alias("hour_max_played"),
        F.min("action_minute").alias("minute_min"),
        F.max("action_minute").alias("minute_max"),
        F.max("as_of").alias("as_of"),
    ]
    for k in range(3):
        aggs.append(nz(F.count_if(F.col("recommended_type") == k)).alias(f"rec{k}_count"))
    for b in BEHAVIOURS:
        aggs.append(F.sum(b).cast("long").alias(f"{b}_sum"))
    for band, cond in BANDS.items():
        in_band = cond(comp)
        aggs.append(nz(F.count_if(in_band)).alias(f"band_{band}"))
        for b in BEHAVIOURS:
            aggs.append(F.sum(F.when(in_band, F.col(b))).cast("long").alias(f"{band}_{b}_sum"))
    return aggs


def category_counts(prepared: DataFrame) -> DataFrame:
    """Per ``user``, a struct of ``uid``: distinct classes, channels and recommendation types, of all and of played events."""
    names = ["classification", "installation_channel", "recommended_type"]
    codes = F.explode(F.array(*[F.struct(F.lit(i).alias("field"), F.col(c).alias("code")) for i, c in enumerate(names)]))
    events = prepared.select(F.struct("uid").alias("user"), "played", codes.alias("c"))
    seen = events.groupBy("user", "c.field", "c.code").agg(F.max("played").alias("played"))

    def count(name: str, *conditions: Column) -> Column:
        known = (F.col("field") == names.index(name)) & F.col("code").isNotNull()
        return F.count_if(reduce(and_, conditions, known)).cast("long")

    return seen.groupBy("user").agg(
        count("classification").alias("class_count"),
        nz(count("classification", F.col("played"))).alias("class_count_played"),
        count("installation_channel").alias("channel_count"),
        count("recommended_type").alias("rec_type_count"),
        nz(count("recommended_type", F.col("played"))).alias("rec_type_count_played"),
    )


def user_stats(prepared: DataFrame) -> DataFrame:
    """All per-user aggregates.  Events without a user count as one user, whom only a struct matches in a join."""
    stats = prepared.groupBy(F.struct("uid").alias("user")).agg(*user_aggregates())
    return stats.join(category_counts(prepared), "user").select("user.uid", "*").drop("user")


# ---------------------------------------------------------------------------
# Block projections over user_stats
# ---------------------------------------------------------------------------


def _sum5(prefix: str = "") -> Column:
    cols = [F.col(f"{prefix}{b}_sum") for b in BEHAVIOURS]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


TIME_DELTA_COLUMNS = [
    "action_time_delta_mean", "action_time_delta_std", "upload_time_delta_mean",
    "upload_time_delta_std", "action_upload_days_mean", "action_upload_days_std",
    "action_upload_days_mean_played", "action_upload_days_std_played",
]
COMPLETION_COLUMNS = ["completion_mean", "completion_std", "completion_mean_played", "completion_std_played"]


def time_delta_columns() -> list[Column]:
    return [F.col(c) for c in TIME_DELTA_COLUMNS]


def completion_columns() -> list[Column]:
    return [F.col(c) for c in COMPLETION_COLUMNS]


def engagement_total_columns() -> list[Column]:
    return [F.col(f"{b}_sum") for b in BEHAVIOURS] + [
        (F.col("comment_sum") + F.col("forward_sum") + F.col("like_sum")).alias("comment_forward_like_sum"),
        (F.col("show_sum") + F.col("click_sum")).alias("show_click_sum"),
        _sum5().alias("all_sum"),
    ]


def watch_time_columns() -> list[Column]:
    return [
        F.col("duration_sum"),
        F.col("duration_sum_played"),
        F.col("playback_sum"),
        ratio("playback_sum", "duration_sum").alias("playback_per_duration"),
        ratio("duration_sum_played", "duration_sum").alias("played_duration_share"),
        ratio("playback_sum", "played_count").alias("playback_per_played"),
        ratio("duration_sum_played", "played_count").alias("duration_per_played"),
    ]


def breadth_columns() -> list[Column]:
    return [
        F.col("event_count"),
        F.col("played_count"),
        F.col("creator_count"),
        F.col("creator_count_played"),
        F.col("class_count"),
        F.col("class_count_played"),
        F.col("channel_count"),
        F.col("zero_play_count"),
        ratio("zero_play_count", "event_count").alias("zero_play_share"),
    ]


def completion_band_columns() -> list[Column]:
    return [F.col(f"band_{b}") for b in BANDS]


def band_engagement_columns() -> list[Column]:
    out = []
    for band in BANDS:
        out += [F.col(f"{band}_{b}_sum") for b in BEHAVIOURS]
        out.append(_sum5(f"{band}_").alias(f"{band}_all_sum"))
        out += [ratio(f"{band}_{b}_sum", f"band_{band}").alias(f"{band}_{b}_rate") for b in BEHAVIOURS]
        out.append(ratio(_sum5(f"{band}_"), f"band_{band}").alias(f"{band}_all_rate"))
    return out


def engagement_rate_columns() -> list[Column]:
    out = []
    for b in ["show", "click", "like", "forward", "all"]:
        s = _sum5() if b == "all" else F.col(f"{b}_sum")
        out.append(ratio(s, "played_count").alias(f"{b}_per_played"))
        out.append(ratio(s, "event_count").alias(f"{b}_per_event"))
    return out


def tag_columns() -> list[Column]:
    return [
        F.col("tag_count"),
        ratio("tag_count", "event_count").alias("tags_per_event"),
        ratio("tag_count", "played_count").alias("tags_per_played"),
    ]


def active_hour_columns() -> list[Column]:
    return [
        F.col("hour_min"),
        F.col("hour_max"),
        (F.col("hour_max") - F.col("hour_min")).alias("hour_span"),
        F.col("hour_min_played"),
        F.col("hour_max_played"),
        (F.col("hour_max_played") - F.col("hour_min_played")).alias("hour_span_played"),
        F.col("minute_min"),
        F.col("minute_max"),
    ]


def recency_columns() -> list[Column]:
    days = F.col("first_days_to_end")
    on_last_day = F.col("first_bdate") == F.col("as_of")
    return [
        F.col("first_day"),
        F.col("first_weekday"),
        days,
        *[(days <= k).cast("int").alias(f"within_{k}") for k in (1, 3, 5, 7)],
        F.col("first_weekday").isin(5, 6).cast("int").alias("is_weekend"),
        F.when(on_last_day, (F.col("hour_max") == 23).cast("int")).alias("late_hour_23"),
        F.when(on_last_day, F.col("hour_max").isin(21, 22).cast("int")).alias("late_hour_21_22"),
    ]


def recommendation_columns() -> list[Column]:
    counts = [F.col(f"rec{k}_count") for k in range(3)]
    return [
        F.col("rec_type_count"),
        F.col("rec_type_count_played"),
        ratio("rec_type_count_played", "rec_type_count").alias("rec_played_share"),
        *counts,
        C.first_argmax(counts).alias("rec_most"),
        C.first_argmin(counts).alias("rec_least"),
    ]


GAP_COLUMNS = ["gap_max", "gap_mean", "gap_std", "played_gap_max", "played_gap_min",
               "played_gap_mean", "played_gap_std"]


# ---------------------------------------------------------------------------
# Secondary per-user tables
# ---------------------------------------------------------------------------


def spine(log: DataFrame) -> DataFrame:
    """Attributes of each user's earliest row: smallest behavior_ms, then vid, then the attributes in order."""
    attributes = ["gender", "age", "education", LABEL]
    return first_per_key(log.select("uid", "behavior_ms", "vid", *attributes), "uid", ["behavior_ms", "vid"]).select("uid", *attributes)


def first_event_table(prepared: DataFrame) -> DataFrame:
    """Calendar facts of each user's first row (for the recency block)."""
    first = prepared.groupBy("uid").agg(F.min("behavior_ms").alias("first_ms"), F.max("as_of").alias("as_of"))
    secs = F.floor(F.col("first_ms") / 1000)
    return first.select(
        "uid",
        C.utc_day(secs).alias("first_day"),
        C.utc_weekday(secs).alias("first_weekday"),
        F.datediff(F.col("as_of"), C.utc_date(secs)).alias("first_days_to_end"),
        C.utc_date(secs).alias("first_bdate"),
    )


def gap_table(log: DataFrame) -> DataFrame:
    """Gap statistics (seconds) between consecutive events and played events.

    Events at the same time need no order: whichever comes first, the gaps are the same.
    """
    gaps = spread_gaps(log, "uid", "behavior_ms", [], C.played(), scale=1000.0)
    return gaps.groupBy("uid").agg(
        F.max("gap").alias("gap_max"),
        F.avg("gap").alias("gap_mean"),
        F.stddev_samp("gap").alias("gap_std"),
        F.max("played_gap").alias("played_gap_max"),
        F.min("played_gap").alias("played_gap_min"),
        F.avg("played_gap").alias("played_gap_mean"),
        F.stddev_samp("played_gap").alias("played_gap_std"),
    )


def creator_popularity_table(log: DataFrame) -> DataFrame:
    """Per non-null creator: distinct videos, distinct viewers, rows, hot flag."""
    named = log.filter(F.col("creator").isNotNull())
    # Distinct counts as two-level aggregates (partial counts shuffle, not
    # rows); a null vid or uid is no video or viewer.
    by_video = named.groupBy("creator", "vid").agg(F.count(F.lit(1)).alias("_n")).groupBy("creator").agg(
        F.count("vid").alias("video_count"), F.sum("_n").cast("long").alias("play_count")
    )
    viewers = named.select("creator", "uid").distinct().groupBy("creator").agg(
        F.count("uid").alias("viewer_count")
    )
    items = by_video.join(viewers, "creator").select("creator", "video_count", "viewer_count", "play_count")
    return above_mean_flag(items, ["video_count", "viewer_count", "play_count"])


def video_user_pairs(prepared: DataFrame) -> DataFrame:
    """(vid, uid) partial aggregates shared by the video-level features."""
    return prepared.groupBy("vid", "uid").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("comp").alias("_comp_sum"),
        F.count("comp").alias("_comp_n"),
        F.sum("aud").alias("_age_sum"),
        F.count("aud").alias("_age_n"),
    )


def video_popularity_table(pairs: DataFrame) -> DataFrame:
    """Per video: rows, distinct viewers, mean completion, hot flag."""
    items = pairs.groupBy("vid").agg(
        F.sum("_rows").cast("long").alias("play_count"),
        F.count(F.lit(1)).alias("viewer_count"),
        F.try_divide(F.sum("_comp_sum"), F.sum("_comp_n")).alias("completion_mean"),
    )
    return above_mean_flag(items, ["play_count", "viewer_count", "completion_mean"])


def video_age_bins_table(pairs: DataFrame) -> DataFrame:
    """Per video: mean age in days at viewing and its quartile band over videos."""
    ages = pairs.groupBy("vid").agg(
        F.try_divide(F.sum("_age_sum"), F.sum("_age_n")).alias("age_days")
    )
    edges = quantile_edges(ages, "age_days")
    banded = ages.crossJoin(F.broadcast(edges))
    return banded.select(
        "vid", "age_days",
        quantile_band(F.col("age_days"), F.col("q1"), F.col("q2"), F.col("q3"), F.col("qmax")).alias("age_bin"),
    )


def creator_user_table(log: DataFrame, creators: DataFrame) -> DataFrame:
    """Per user: distinct creators (all, played) and distinct hot creators."""
    pairs = log.filter(F.col("creator").isNotNull()).groupBy("uid", "creator").agg(
        F.max(C.played().cast("int")).alias("_any_played")
    )
    hot = creators.select("creator", "is_hot")
    joined = pairs.join(hot, "creator", "left")
    return joined.groupBy("uid").agg(
        F.count(F.lit(1)).alias("creator_count"),
        nz(F.sum("_any_played")).alias("creator_count_played"),
        F.sum(F.coalesce(F.col("is_hot"), F.lit(0))).cast("long").alias("hot_creator_count"),
    )


def tag_user_table(log: DataFrame) -> DataFrame:
    """Per user: the number of distinct tags seen (users without tags absent)."""
    tags = log.select("uid", F.explode(C.tag_list("tag")).alias("t"))
    return tags.groupBy("uid", "t").agg(F.count(F.lit(1)).alias("_n")).groupBy("uid").agg(
        F.count(F.lit(1)).alias("tag_count")
    )


def hot_video_user_table(pairs: DataFrame, videos: DataFrame, bins: DataFrame) -> DataFrame:
    """Per user: events on hot videos and the mean age band over events.

    Events without a video key count as one video, so the joins match nulls.
    """
    hot = videos.select(F.col("vid").alias("_hot_vid"), "is_hot")
    aged = bins.select(F.col("vid").alias("_aged_vid"), "age_bin")
    joined = (
        pairs.select("vid", "uid", "_rows")
        .join(hot, F.col("vid").eqNullSafe(F.col("_hot_vid")), "left")
        .join(aged, F.col("vid").eqNullSafe(F.col("_aged_vid")), "left")
    )
    return joined.groupBy("uid").agg(
        F.sum(F.when(F.col("is_hot") == 1, F.col("_rows")).otherwise(0)).cast("long").alias("hot_video_events"),
        F.try_divide(
            F.sum(F.col("_rows") * F.col("age_bin")),
            F.sum(F.when(F.col("age_bin").isNotNull(), F.col("_rows"))),
        ).alias("content_age_mean"),
    )


def label_rates_table(log: DataFrame, users: DataFrame) -> DataFrame:
    """(attribute, value, users, rate): mean label over distinct (uid, value)
    pairs of labelled users, one lookup per attribute."""
    labelled = users.filter(F.col(LABEL).isin(0, 1)).select("uid", F.col(LABEL).alias("_label"))
    rows = log.select("uid", *RATE_ATTRIBUTES).join(labelled, "uid")
    stacked = rows.select(
        "uid", "_label",
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("attribute"), F.col(a).cast("int").alias("value")) for a in RATE_ATTRIBUTES
        ])).alias("a"),
    ).select("uid", "_label", "a.attribute", "a.value")
    return stacked.distinct().groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("users"), F.avg("_label").alias("rate")
    )


def label_rate_user_table(log: DataFrame, rates: DataFrame) -> DataFrame:
    """Per user: mean looked-up rate of each attribute over the user's rows."""
    out = log.select("uid", *RATE_ATTRIBUTES)
    for a in RATE_ATTRIBUTES:
        lookup = rates.filter(F.col("attribute") == a).select(
            F.col("value").alias(f"_v_{a}"), F.col("rate").alias(f"_r_{a}")
        )
        out = out.join(lookup, F.col(a) == F.col(f"_v_{a}"), "left")
    return out.groupBy("uid").agg(*[F.avg(f"_r_{a}").alias(name) for a, name in RATE_ATTRIBUTES.items()])


def cohort_table(stats: DataFrame, users: DataFrame) -> DataFrame:
    """Per user: mean event count and hour span of users sharing each attribute."""
    base = stats.select(
        "uid", "event_count", (F.col("hour_max") - F.col("hour_min")).alias("hour_span")
    ).join(users.select("uid", "age", "gender", "education"), "uid")
    out = None
    for a in ["age", "gender", "education"]:
        part = cohort_mean(base, "uid", a, {f"{a}_event_mean": "event_count", f"{a}_span_mean": "hour_span"})
        out = part if out is None else out.join(part, "uid")
    return out


# ---------------------------------------------------------------------------
# The feature model: all tables of one cleaned log
# ---------------------------------------------------------------------------


class RetentionFeatures:
    """Lazily built tables of one cleaned log; every block reads from here."""

    def __init__(self, log: DataFrame, store=None):
        """``store(name, build)`` may keep a shared table (built by ``build``)
        and return the stored copy; without it tables stay plain plans."""
        self.log = log
        self.prepared = prepare(log)
        self._store = store
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build):
        if name not in self._cache:
            self._cache[name] = self._store(name, build) if self._store else build()
        return self._cache[name]

    @property
    def stats(self) -> DataFrame:
        return self._get("stats", lambda: user_stats(self.prepared))

    @property
    def users(self) -> DataFrame:
        return self._get("users", lambda: spine(self.log))

    @property
    def pairs(self) -> DataFrame:
        return self._get("pairs", lambda: video_user_pairs(self.prepared))

    @property
    def creators(self) -> DataFrame:
        return self._get("creators", lambda: creator_popularity_table(self.log))

    @property
    def videos(self) -> DataFrame:
        return self._get("videos", lambda: video_popularity_table(self.pairs))

    @property
    def age_bins(self) -> DataFrame:
        return self._get("age_bins", lambda: video_age_bins_table(self.pairs))

    @property
    def rates(self) -> DataFrame:
        return self._get("rates", lambda: label_rates_table(self.log, self.users))

    @property
    def gaps(self) -> DataFrame:
        return self._get("gaps", lambda: gap_table(self.log))

    def block(self, columns: list[Column], *extra: DataFrame) -> DataFrame:
        """``uid`` plus ``columns`` over user_stats left-joined with ``extra`` tables."""
        t = self.stats
        for e in extra:
            t = t.join(e, "uid", "left")
        return t.select("uid", *columns)

    def creator_users(self) -> DataFrame:
        return creator_user_table(self.log, self.creators)

    def hot_video_users(self) -> DataFrame:
        return hot_video_user_table(self.pairs, self.videos, self.age_bins)

    def first_events(self) -> DataFrame:
        return first_event_table(self.prepared)

    def tags(self) -> DataFrame:
        return tag_user_table(self.log)

    def label_rates(self) -> DataFrame:
        return label_rate_user_table(self.log, self.rates)

    def cohorts(self) -> DataFrame:
        return cohort_table(self.stats, self.users)

    # -- blocks -------------------------------------------------------------

    def time_delta_features(self) -> DataFrame:
        return self.block(time_delta_columns())

    def completion_features(self) -> DataFrame:
        return self.block(completion_columns())

    def engagement_totals(self) -> DataFrame:
        return self.block(engagement_total_columns())

    def watch_time_features(self) -> DataFrame:
        return self.block(watch_time_columns())

    def breadth_features(self) -> DataFrame:
        return self.block(breadth_columns(), self.creator_users())

    def completion_bands(self) -> DataFrame:
        return self.block(completion_band_columns())

    def band_engagement(self) -> DataFrame:
        return self.block(band_engagement_columns())

    def engagement_rates(self) -> DataFrame:
        return self.block(engagement_rate_columns())

    def tag_features(self) -> DataFrame:
        return self.block(tag_columns(), self.tags())

    def active_hour_features(self) -> DataFrame:
        return self.block(active_hour_columns())

    def recency_features(self) -> DataFrame:
        return self.block(recency_columns(), self.first_events())

    def gap_features(self) -> DataFrame:
        return self.block([F.col(c) for c in GAP_COLUMNS], self.gaps)

    def recommendation_features(self) -> DataFrame:
        return self.block(recommendation_columns())

    def hot_creator_features(self) -> DataFrame:
        cu = self.creator_users()
        return self.block(
            [
                F.when(F.col("creator_count").isNotNull(), F.col("hot_creator_count")).alias("hot_creator_count"),
                ratio("hot_creator_count", "creator_count").alias("hot_creator_share"),
            ],
            cu,
        )

    def hot_video_features(self) -> DataFrame:
        return self.block(
            [
                F.coalesce(F.col("hot_video_events"), F.lit(0)).cast("long").alias("hot_video_events"),
                ratio(F.coalesce(F.col("hot_video_events"), F.lit(0)), "event_count").alias("hot_video_share"),
            ],
            self.hot_video_users(),
        )

    def content_age_features(self) -> DataFrame:
        return self.block([F.col("content_age_mean")], self.hot_video_users())

    def label_rate_features(self) -> DataFrame:
        return self.block([F.col(n) for n in RATE_ATTRIBUTES.values()], self.label_rates())

    def cohort_features(self) -> DataFrame:
        names = [f"{a}_{s}_mean" for a in ["age", "gender", "education"] for s in ["event", "span"]]
        return self.block([F.col(n) for n in names], self.cohorts())

    def user_activity_summary(self) -> DataFrame:
        return self.block(
            [
                F.col("event_count"),
                F.col("played_count"),
                ratio("click_sum", "event_count").alias("click_rate"),
                F.col("gap_mean"),
                F.col("gap_std"),
            ],
            self.gaps,
        )

    def feature_table(self) -> DataFrame:
        """All blocks together: one row per user, label and ~156 features."""
        cu = self.creator_users()
        hv = self.hot_video_users()
        t = self.stats
        for e in [self.users.select("uid", "gender", "age", "education", LABEL), cu, hv,
                  self.first_events(), self.gaps, self.tags(), self.label_rates(), self.cohorts()]:
            t = t.join(e, "uid", "left")
        cohort_names = [f"{a}_{s}_mean" for a in ["age", "gender", "education"] for s in ["event", "span"]]
        columns = (
            [F.col("gender"), F.col("age"), F.col("education"), F.col(LABEL)]
            + time_delta_columns() + completion_columns() + engagement_total_columns()
            + [c for c in watch_time_columns()]
            + breadth_columns()
            + completion_band_columns() + band_engagement_columns() + engagement_rate_columns()
            + [F.col(n) for n in RATE_ATTRIBUTES.values()]
            + tag_columns() + active_hour_columns() + recency_columns()
            + [F.col(c) for c in GAP_COLUMNS] + recommendation_columns()
            + [
                F.when(F.col("creator_count").isNotNull(), F.col("hot_creator_count")).alias("hot_creator_count"),
                ratio("hot_creator_count", "creator_count").alias("hot_creator_share"),
                F.coalesce(F.col("hot_video_events"), F.lit(0)).cast("long").alias("hot_video_events"),
                ratio(F.coalesce(F.col("hot_video_events"), F.lit(0)), "event_count").alias("hot_video_share"),
                F.col("content_age_mean"),
            ]
            + [F.col(n) for n in cohort_names]
        )
        out = t.select("uid", *columns)
        if len(set(out.columns)) != len(out.columns):
            raise AssertionError("duplicate feature names")
        return out


# ---------------------------------------------------------------------------
# Item-level tables
# ---------------------------------------------------------------------------


def feature_correlation(features: DataFrame, label: str) -> DataFrame:
    """Per feature column: users with a value, share of users without, and
    Pearson correlation with the 0/1 label (null where either is constant)."""
    labelled = features.where(F.col(label).isin(0, 1))
    names = [c for c in features.columns if c not in ("uid", label)]
    long = labelled.select(F.col(label).cast("double").alias("_y"), *[F.col(c).cast("double").alias(c) for c in names]) \
        .unpivot("_y", names, "feature", "_x")
    y = F.when(F.col("_x").isNotNull(), F.col("_y"))
    varied = (F.min("_x") < F.max("_x")) & (F.min(y) < F.max(y))
    correlation = F.try_divide(F.covar_pop("_x", "_y"), F.stddev_pop("_x") * F.stddev_pop(y))
    return long.groupBy("feature").agg(
        F.count("_x").alias("user_count"),
        (F.count_if(F.col("_x").isNull()) / F.count(F.lit(1))).alias("missing_share"),
        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"),
    )


def event_user_context_frame(log: DataFrame) -> DataFrame:
    """Every event with its user's playback statistics (count/sum 0 when none)."""
    v = F.col("video_playback_time")
    stats = log.groupBy("uid").agg(
        F.count(v).alias("user_play_count"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("user_play_sum"),
        F.avg(v).alias("user_play_mean"),
        F.median(v).alias("user_play_median"),
        F.max(v).alias("user_play_max"),
        F.min(v).alias("user_play_min"),
        F.stddev_samp(v).alias("user_play_std"),
    )
    return log.select("uid", "vid", "behavior_ms", "video_playback_time").join(stats, "uid", "left")


def video_playback_stats_frame(log: DataFrame) -> DataFrame:
    """Per video: the full set of playback statistics, 0 where undefined.

    Values are first counted per (vid, value), so a video with a huge share
    of the rows is reduced to its distinct values before the exact quantiles
    (``percentile`` with a frequency column) and the central moments.
    """
    v = F.col("video_playback_time")
    vals = log.groupBy("vid", "video_playback_time").agg(F.count("video_playback_time").alias("w"))
    base = vals.groupBy("vid").agg(
        F.sum("w").cast("long").alias("play_n"),
        F.count(v).cast("long").alias("play_nunique"),
        F.sum(v * F.col("w")).alias("play_sum"),
        F.percentile(v, 0.5, F.col("w")).alias("play_median"),
        F.percentile(v, 0.25, F.col("w")).alias("play_q25"),
        F.min(v).alias("play_min"),
        F.max(v).alias("play_max"),
    ).withColumn("play_mean", F.col("play_sum") / F.col("play_n"))
    means = base.select(F.col("vid").alias("_vid"), "play_mean")
    moments = vals.join(means, F.col("vid").eqNullSafe(F.col("_vid"))).groupBy("_vid").agg(
        F.sum(F.col("w") * F.pow(v - F.col("play_mean"), 2)).alias("m2s"),
        F.sum(F.col("w") * F.pow(v - F.col("play_mean"), 3)).alias("m3s"),
    )
    t = base.join(moments, F.col("vid").eqNullSafe(F.col("_vid")))
    n = F.col("play_n").cast("double")
    spread = F.col("play_nunique") > 1  # equal values have none, whatever their rounded mean
    var = F.when(spread, F.col("m2s") / (n - 1))
    std = F.sqrt(var)
    # Bias-corrected sample skewness: n / ((n-1)(n-2)) * sum(((x - mean) / s)^3).
    skew = F.when(
        (n > 2) & spread & (F.col("m2s") > 0),
        n / ((n - 1) * (n - 2)) * F.col("m3s") / F.pow(std, 3),
    )
    z = F.lit(0.0)
    return t.select(
        "vid", "play_n", "play_nunique",
        F.coalesce(F.col("play_sum"), z).alias("play_sum"),
        F.coalesce(F.col("play_mean"), z).alias("play_mean"),
        F.coalesce(F.col("play_median"), z).alias("play_median"),
        F.coalesce(F.col("play_q25"), z).alias("play_q25"),
        F.coalesce(var, z).alias("play_var"),
        F.coalesce(std, z).alias("play_std"),
        F.coalesce(skew, z).alias("play_skew"),
        F.coalesce(F.col("play_min"), z).alias("play_min"),
        F.coalesce(F.col("play_max"), z).alias("play_max"),
    )


def column_summary(log: DataFrame) -> DataFrame:
    """Mean, quartiles and maximum of duration, playback and completion.

    Rows are counted per distinct value first; all figures come from these counts.
    """
    stacked = log.select(
        F.explode(F.array(
            F.struct(F.lit("video_duration").alias("column_name"), F.col("video_duration").cast("double").alias("v")),
            F.struct(F.lit("video_playback_time").alias("column_name"), F.col("video_playback_time").alias("v")),
            F.struct(F.lit("completion").alias("column_name"), C.completion().alias("v")),
        )).alias("s")
    ).select("s.column_name", "s.v").filter(F.col("v").isNotNull())
    counted = stacked.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("w")).checkpoint()
    ends = counted.groupBy("column_name").agg((F.sum(F.col("v") * F.col("w")) / F.sum("w")).alias("mean"), F.max("v").alias("max"))
    quartiles = exact_quantiles(counted, "column_name", "v", "w", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return ends.join(quartiles, "column_name").select("column_name", "mean", "q25", "q50", "q75", "max")


def tag_document_frame(log: DataFrame) -> DataFrame:
    """Per user: all tags in viewing order with repeats, space-separated; null for users without tags."""
    rows = log.select("uid", "behavior_ms", "vid", "tag", C.tag_list("tag").alias("tags"))
    tagged = F.when(F.size("tags") > 0, F.struct("behavior_ms", "vid", "tag", "tags"))
    per_user = rows.groupBy("uid").agg(F.sort_array(F.collect_list(tagged)).alias("_rows"))
    tokens = F.flatten(F.transform(F.col("_rows"), lambda r: r["tags"]))
    any_tag = F.size("_rows") > 0
    return per_user.select(
        "uid",
        F.when(any_tag, F.array_join(tokens, " ")).alias("tag_doc"),
        F.when(any_tag, F.size(tokens).cast("long")).alias("tag_tokens"),
    )


def video_tag_frame(log: DataFrame) -> DataFrame:
    """Per distinct (vid, tag): number of tags and the tag list."""
    pairs = log.select("vid", "tag").distinct()
    return pairs.select("vid", "tag", C.tag_count("tag").alias("tag_count"), C.tag_list("tag").alias("tag_list"))


def video_day_frame(log: DataFrame) -> DataFrame:
    """Per video and UTC day: events, distinct viewers and mean completion.

    Rows are first summed per viewer, so a very popular video shuffles its
    viewers once a day, not its events.
    """
    viewers = log.groupBy("vid", F.to_date("behavior_ts").alias("day"), "uid").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(C.completion()).alias("_sum"), F.count(C.completion()).alias("_known")
    )
    return viewers.groupBy("vid", "day").agg(
        F.sum("_n").alias("event_count"),
        F.count(F.lit(1)).alias("viewer_count"),
        (F.sum("_sum") / F.when(F.sum("_known") > 0, F.sum("_known"))).alias("completion_mean"),
    )


def user_day_frame(log: DataFrame) -> DataFrame:
    """Per user and UTC day: events, and events played (an unknown playback time counts as played)."""
    return log.groupBy("uid", F.to_date("behavior_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("event_count"), F.count_if(C.played()).alias("played_count")
    )


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------


_FEATURES: dict[tuple[str, int], RetentionFeatures] = {}


def features_of(spark: SparkSession, data_dir: str) -> RetentionFeatures:
    """The feature tables of a folder's cleaned log, built once per
    application: the wide per-user aggregate takes a few thousand calls
    into the JVM to declare, which every block then shares."""
    log = clean_behavior_log(spark, data_dir)
    key = (spark.sparkContext.applicationId, id(log))
    if key not in _FEATURES:
        from behavio.session import input_fingerprint
        from behavio.sources.store import materialize
        from behavio.sources.tables import table_path

        source = table_path(data_dir, "behavior_log")
        fp = input_fingerprint(spark, source)

        def store(name: str, build) -> DataFrame:
            # Tables several blocks read (per-user statistics, video-viewer
            # pairs, the spine, creator and rate tables) are each far smaller
            # than the log; storing them once means every block reads a
            # narrow stored table instead of re-scanning and re-shuffling
            # the log.
            return materialize(spark, f"retention_{name}", fp, lambda: {"t": build()}, ["t"], source=source)["t"]

        _FEATURES[key] = RetentionFeatures(log, store)
    return _FEATURES[key]


def user_spine(spark, data_dir):
    """One row per user: gender, age, education and label of the earliest event."""
    return features_of(spark, data_dir).users


def time_delta_features(spark, data_dir):
    return features_of(spark, data_dir).time_delta_features()


def completion_features(spark, data_dir):
    return features_of(spark, data_dir).completion_features()


def engagement_totals(spark, data_dir):
    return features_of(spark, data_dir).engagement_totals()


def watch_time_features(spark, data_dir):
    return features_of(spark, data_dir).watch_time_features()


def breadth_features(spark, data_dir):
    return features_of(spark, data_dir).breadth_features()


def completion_bands(spark, data_dir):
    return features_of(spark, data_dir).completion_bands()


def band_engagement(spark, data_dir):
    return features_of(spark, data_dir).band_engagement()


def engagement_rates(spark, data_dir):
    return features_of(spark, data_dir).engagement_rates()


def label_rate_features(spark, data_dir):
    return features_of(spark, data_dir).label_rate_features()


def fit_label_rates(spark, data_dir):
    """The six retention-rate lookups, each also written as CSV with a header."""
    from behavio.session import run_dir
    from behavio.sources.store import write_csv

    rates = features_of(spark, data_dir).rates
    out = run_dir(spark, "label_rates")
    rates.write.parquet(f"{out}/all")
    stored = spark.read.parquet(f"{out}/all")
    for a in RATE_ATTRIBUTES:
        write_csv(stored.filter(F.col("attribute") == a).select(
            F.col("value").alias(a), F.col("users"), F.col("rate")), f"{out}/{a}")
    return stored.select("attribute", "value", "users", "rate")


def tag_features(spark, data_dir):
    return features_of(spark, data_dir).tag_features()


def active_hour_features(spark, data_dir):
    return features_of(spark, data_dir).active_hour_features()


def recency_features(spark, data_dir):
    return features_of(spark, data_dir).recency_features()


def gap_features(spark, data_dir):
    return features_of(spark, data_dir).gap_features()


def recommendation_features(spark, data_dir):
    return features_of(spark, data_dir).recommendation_features()


def hot_creator_features(spark, data_dir):
    return features_of(spark, data_dir).hot_creator_features()


def hot_video_features(spark, data_dir):
    return features_of(spark, data_dir).hot_video_features()


def content_age_features(spark, data_dir):
    return features_of(spark, data_dir).content_age_features()


def cohort_features(spark, data_dir):
    return features_of(spark, data_dir).cohort_features()


def user_activity_summary(spark, data_dir):
    """Events, played events, click rate and gap mean/spread per user."""
    return features_of(spark, data_dir).user_activity_summary()


def creator_popularity(spark, data_dir):
    return features_of(spark, data_dir).creators


def video_popularity(spark, data_dir):
    return features_of(spark, data_dir).videos


def video_content_age_bins(spark, data_dir):
    return features_of(spark, data_dir).age_bins


def event_user_context(spark, data_dir):
    return event_user_context_frame(clean_behavior_log(spark, data_dir))


def video_playback_stats(spark, data_dir):
    return video_playback_stats_frame(clean_behavior_log(spark, data_dir))


def log_column_summary(spark, data_dir):
    return column_summary(clean_behavior_log(spark, data_dir))


def tag_document(spark, data_dir):
    return tag_document_frame(clean_behavior_log(spark, data_dir))


def video_tags(spark, data_dir):
    return video_tag_frame(clean_behavior_log(spark, data_dir))


def retention_feature_table(spark, data_dir):
    """The flagship table, stored as Parquet and written as CSV with a header."""
    from behavio.session import input_fingerprint
    from behavio.sources.store import materialize, write_csv
    from behavio.sources.tables import table_path
    from behavio.session import run_dir

    source = table_path(data_dir, "behavior_log")
    table = materialize(
        spark, "retention_features", input_fingerprint(spark, source),
        lambda: {"table": features_of(spark, data_dir).feature_table()}, ["table"], source=source,
    )["table"]
    write_csv(table, f"{run_dir(spark, 'retention_features')}/csv")
    return table


def video_engagement_trend(spark, data_dir):
    """How each video's popularity develops from day to day."""
    return video_day_frame(clean_behavior_log(spark, data_dir))


def user_day_activity(spark, data_dir):
    """Daily activity of every user, the view behind the retention label."""
    return user_day_frame(clean_behavior_log(spark, data_dir))


def feature_label_correlation(spark, data_dir):
    """How strongly each retention feature goes with being retained.  Rates
    looked up from labels are left out: they contain the users' own."""
    return feature_correlation(retention_feature_table(spark, data_dir).drop(*RATE_ATTRIBUTES.values()), LABEL)
