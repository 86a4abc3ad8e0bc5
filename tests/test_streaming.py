"""Streaming jobs end where the batch jobs are, and a rerun adds nothing."""

from behavio.plans import retention
from behavio.sources.behavior_log import RAW_FIELDS, ingest_behavior_log
from behavio.sources.tables import table_path
from behavio.streaming import ingest as stream
from conftest import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_stream_ingest_equals_batch_and_survives_rerun(spark, odd_dir):
    first = rows(stream.stream_ingest_behavior_log(spark, odd_dir))
    assert_same_rows(first, rows(ingest_behavior_log(spark, odd_dir)))
    again = rows(stream.stream_ingest_behavior_log(spark, odd_dir))
    assert_same_rows(again, first)
    root = stream.stream_root(spark, "ingest", table_path(odd_dir, "behavior_log"))
    stored = spark.read.parquet(*stream.complete_batches(spark, f"{root}/typed"))
    assert stored.columns == [*RAW_FIELDS, "_day"]  # and no key as long as the line


def test_stream_engagement_totals_equal_batch(spark, tiny_dir):
    got = stream.stream_engagement_totals(spark, tiny_dir)
    want = retention.engagement_totals(spark, tiny_dir)
    assert got.columns == want.columns
    assert_same_rows(rows(got), rows(want))


def test_stream_video_popularity_counts(spark, tiny_dir):
    got = {r["vid"]: r for r in stream.stream_video_popularity(spark, tiny_dir).collect()}
    want = {r["vid"]: r for r in retention.video_popularity(spark, tiny_dir).collect()}
    assert set(got) == set(want)
    for vid, r in want.items():
        assert got[vid]["play_count"] == r["play_count"]
        assert got[vid]["viewer_count"] == r["viewer_count"]
