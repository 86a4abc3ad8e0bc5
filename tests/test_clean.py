"""Odd values of the log: upload times that are no dates, and events without a video key."""

from pyspark.sql import functions as F

from behavio.operators.encode import fit_dictionary
from behavio.plans.clean import ENCODED, clean_log
from behavio.plans.retention import hot_video_user_table
from behavio.sources.behavior_log import TYPED_SCHEMA, with_usual_gender


def test_upload_times_out_of_range_become_null(spark):
    made_up = [{"uid": "u", "vid": str(t), "upload_time": t, "timestamp_of_behavior": 1_793_000_000_000} for t in (99_999_999_999_999, 1_792_000_000, None)]
    typed = spark.createDataFrame([tuple(row.get(f.name) for f in TYPED_SCHEMA) for row in made_up], TYPED_SCHEMA)
    cleaned = clean_log(typed, fit_dictionary(typed, ENCODED))
    got = {r.vid: (r.s, r.upload_day) for r in cleaned.select("vid", F.unix_seconds("upload_ts").alias("s"), "upload_day").collect()}
    assert got == {"99999999999999": (None, None), "1792000000": (1_792_000_000, 14), "None": (None, None)}


def test_events_without_a_video_key_count_as_one_video(spark):
    pairs = spark.createDataFrame([("a", "u", 1), (None, "u", 3), (None, "v", 2), ("b", "v", 2)], "vid string, uid string, _rows long")
    videos = spark.createDataFrame([("a", 0), (None, 1), ("b", 0)], "vid string, is_hot int")
    bins = spark.createDataFrame([("a", 0), (None, 2), ("b", None)], "vid string, age_bin int")
    got = {r.uid: (r.hot_video_events, r.content_age_mean) for r in hot_video_user_table(pairs, videos, bins).collect()}
    assert got == {"u": (3, 1.5), "v": (2, 2.0)}


def test_gender_is_repaired_without_moving_the_log_again(spark, capsys):
    made_up = {"a": ["10", "9", "10", "9"], "b": [None, None, "9"], "c": ["10", None], "d": ["9", "10", "10"]}
    rows = [{"uid": u, "gender": g, "timestamp_of_behavior": 1_793_000_000_000} for u, genders in made_up.items() for g in genders]

    def repaired(*more):
        typed = spark.createDataFrame([tuple(row.get(f.name) for f in TYPED_SCHEMA) for row in [*rows, *more]], TYPED_SCHEMA)
        dictionary = spark.createDataFrame(fit_dictionary(typed, ENCODED).collect(), "column_name string, raw_value string, code int")
        cleaned = clean_log(with_usual_gender(typed.repartition("uid")), dictionary)
        return cleaned, {r.uid: r.gender for r in cleaned.select("uid", "gender").distinct().collect()}

    cleaned, numbers = repaired()
    assert numbers == {"a": 0, "b": 2, "c": 1, "d": 1}  # 9, 10, missing
    cleaned.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(uid") == 1
    # With a value that is no number, all are ordered as text.
    _, texts = repaired({"uid": "e", "gender": "x", "timestamp_of_behavior": 1_793_000_000_000})
    assert texts == {"a": 0, "b": 3, "c": 0, "d": 0, "e": 2}  # 10, 9, x, missing
