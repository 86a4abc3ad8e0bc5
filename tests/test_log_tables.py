"""Per-video and per-user tables over small hand-made logs, with the results worked out by hand."""

import datetime

from pyspark.sql import functions as F

from behavio.plans import retention
from behavio.sources.behavior_log import RAW_FIELDS
from behavio.sources.tables import read_table
from behavio.streaming import ingest as stream


def test_playback_stats_of_constant_single_and_null_videos(spark):
    log = spark.createDataFrame(
        [("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 10.0), ("same", 0.1), ("same", 0.1), ("same", 0.1),
         (None, 3.0), (None, 5.0), (None, None), ("none", None)],
        "vid string, video_playback_time double",
    )
    got = {r.vid: r for r in retention.video_playback_stats_frame(log).collect()}
    a = got["a"]
    assert (a.play_mean, a.play_median, a.play_q25, a.play_var, round(a.play_skew, 6)) == (4.25, 3.0, 1.75, 16.25, 1.469335)
    assert (got["same"].play_var, got["same"].play_std, got["same"].play_skew) == (0.0, 0.0, 0.0)
    assert (got[None].play_n, got[None].play_nunique, got[None].play_sum, got[None].play_var) == (2, 2, 8.0, 2.0)
    assert set(tuple(got["none"])[1:]) == {0}


def test_tags_of_users_and_videos(spark):
    log = spark.createDataFrame(
        [("u", 2, "v", "c$a$"), ("u", 1, "v", "b$"), ("u", 3, "w", "$"), ("u", 4, "w", None), ("bare", 1, "w", None), ("mark", 1, "w", "$")],
        "uid string, behavior_ms long, vid string, tag string",
    )
    docs = {r.uid: (r.tag_doc, r.tag_tokens) for r in retention.tag_document_frame(log).collect()}
    assert docs == {"u": ("b c a", 3), "bare": (None, None), "mark": (None, None)}
    tags = {(r.vid, r.tag): (r.tag_count, r.tag_list) for r in retention.video_tag_frame(log).collect()}
    assert tags == {("v", "c$a$"): (2, ["c", "a"]), ("v", "b$"): (1, ["b"]), ("w", "$"): (1, []), ("w", None): (None, None)}


def test_daily_tables(spark):
    log = spark.createDataFrame(
        [("u", "v", "2026-10-15 23:59:59", 5.0, 10), ("u", "v", "2026-10-15 01:00:00", 0.0, 10), ("w", "v", "2026-10-15 02:00:00", None, 10),
         ("u", "v", "2026-10-16 00:00:00", 4.0, 0), ("u", None, "2026-10-15 03:00:00", 1.0, 3)],
        "uid string, vid string, ts string, video_playback_time double, video_duration int",
    ).withColumn("behavior_ts", F.to_timestamp("ts"))
    first, second = datetime.date(2026, 10, 15), datetime.date(2026, 10, 16)
    assert {tuple(r) for r in retention.video_day_frame(log).collect()} == {("v", first, 3, 2, 0.25), ("v", second, 1, 1, None), (None, first, 1, 1, 0.333)}
    assert {tuple(r) for r in retention.user_day_frame(log).collect()} == {("u", first, 3, 2), ("w", first, 1, 1), ("u", second, 1, 1)}


def test_a_table_is_read_with_files_added_later(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/t.parquet")
    assert read_table(spark, str(tmp_path), "t").count() == 5
    spark.range(5).write.mode("append").parquet(f"{tmp_path}/t.parquet")
    assert read_table(spark, str(tmp_path), "t").count() == 10


def test_stream_keeps_late_lines_and_continues_with_new_files(spark, odd_dir, tmp_path):
    """Four made-up lines from one real one: a far-future time must not make later lines late."""
    base = read_table(spark, odd_dir, "behavior_log").filter(F.col("timestamp_of_behavior").rlike("^1[0-9]{12}$") & F.col("video_duration").rlike("^[0-9]+$")).limit(1).collect()[0].asDict()
    source, root = f"{tmp_path}/log", f"{tmp_path}/out"

    def deliver(*lines):
        rows = [tuple((base | {"uid": uid, "timestamp_of_behavior": time})[f] for f in RAW_FIELDS) for uid, time in lines]
        spark.createDataFrame(rows, ", ".join(f"`{f}` string" for f in RAW_FIELDS)).coalesce(1).write.mode("append").parquet(source)
        stream.ingest_stream(stream.raw_log_stream(spark, source, 1), root)
        return sorted(r.uid for r in stream.ingested(spark, root).collect())

    assert deliver(("a", "1792000000000"), ("b", "9999999999999")) == ["a", "b"]
    assert deliver(("c", "1791000000000"), ("a", "1792000000000")) == ["a", "b", "c"]
    assert deliver(("d", "1500000000000"), ("d", "1500000000000"), ("b", "9999999999999")) == ["a", "b", "c", "d"]
    stream.ingest_stream(stream.raw_log_stream(spark, source, 1), root)
    assert stream.ingested(spark, root).count() == 4


def test_user_statistics_count_categories_without_sorting_events(spark, capsys):
    typed = ("uid string, classification int, installation_channel int, recommended_type int, video_playback_time double, "
             "video_duration int, behavior_ms long, upload_ts timestamp, action_hour int, action_minute int, "
             "show int, click int, like int, comment int, forward int")
    rows = [("a", 1, 7, 0, 0.0), ("a", 1, 7, 1, 2.0), ("a", 2, 8, 1, 0.0), ("b", 3, 7, 2, 0.0), (None, 4, 7, 2, 5.0), (None, 5, 7, 2, 5.0)]
    day = datetime.datetime(2026, 10, 1)
    log = spark.createDataFrame([(*r, 10, 1_793_000_000_000, day, 1, 1, 1, 0, 0, 0, 0) for r in rows], typed)
    stats = retention.user_stats(retention.prepare(log))
    stats.explain()
    plan = capsys.readouterr().out
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan
    names = ["class_count", "class_count_played", "channel_count", "rec_type_count", "rec_type_count_played"]
    got = {r.uid: tuple(r[n] for n in names) for r in stats.collect()}
    assert got == {"a": (2, 1, 2, 2, 1), "b": (1, None, 1, 1, None), None: (2, 2, 1, 1, 1)}


def test_user_spine_compares_only_the_columns_it_returns(spark, capsys):
    log = spark.createDataFrame(
        [("a", 5, "v", 1, 1, 1, 1, "t"), ("a", 3, "w", 2, 2, 2, 0, "t"), ("a", 3, "v", 3, 1, None, None, "t")],
        "uid string, behavior_ms long, vid string, gender int, age int, education int, whether_to_keep int, tag string",
    )
    users = retention.spine(log)
    users.explain()
    assert "tag" not in capsys.readouterr().out.split("Scan")[0]
    assert [tuple(r) for r in users.collect()] == [("a", 3, 1, None, None)]
