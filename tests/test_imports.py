"""Text deliveries, the quality report, visits, folds and correlations over made-up rows worked out by hand."""
from behavio.plans.propensity import visit_frame
from behavio.plans.retention import feature_correlation
from behavio.sources.behavior_log import RAW_FIELDS, RAW_SCHEMA, import_text_log, quality_report, read_text_log
from behavio.sources.tables import import_comments
from test_ingest import line


def test_text_log_keeps_every_character_of_a_field(spark, tmp_path):
    good = line(tag='"a\\$ b$ ', creator="", gender="\r")
    lines = ["\t".join(r) for r in (good, good, line(uid="u2"), line(show="7"))] + ["too\tfew", "\t".join(line()) + "\t", ""]
    (tmp_path / "log.tsv").write_bytes("\n".join(lines).encode() + b"\n")
    got = {r.uid: r for r in import_text_log(spark, str(tmp_path)).collect()}
    assert set(got) == {"u1", "u2"}
    assert (got["u1"].tag, got["u1"].creator, got["u1"].gender) == ('"a\\$ b$ ', None, "\r")
    assert read_text_log(spark, str(tmp_path)).where("reason = 'field_count'").count() == 3


def test_comments_come_back_from_csv_unchanged(spark, tmp_path):
    (tmp_path / "train.csv").write_text(',userid,orderid,rating,tags,commentsKeyWords\n0,9007199254740993,1,NaN," a, ""b""\\\r\nc ",\n', newline="")
    (tmp_path / "test.csv").write_text('orderid,userid,rating,commentsKeyWords,tags\n2,3,4.5,é,""\n')
    got = import_comments(spark, str(tmp_path / "train.csv"), str(tmp_path / "test.csv"))
    assert {tuple(r) for r in got.collect()} == {
        (9007199254740993, 1, None, ' a, "b"\\\r\nc ', None, "train"), (3, 2, 4.5, None, "é", "test"),
    }


def test_quality_report(spark):
    rows = [line(), line(), line(gender="1"), line(uid="u2", gender="-", show="9"), line(uid="u2", gender=None, video_playback_time="NaN")]
    got = {r.field: tuple(r)[1:] for r in quality_report(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert set(got) == set(RAW_FIELDS)
    assert got["gender"] == (2, 0.4, 2, 0, 1)
    assert got["show"] == (0, 0.0, 2, 1, None)
    assert got["video_playback_time"] == (1, 0.2, 1, 0, None)
    assert got["age"] == (0, 0.0, 1, 0, 0)


def test_visits_end_after_a_pause_of_more_than_1800_seconds(spark):
    rows = [(1, 1, 0), (1, 1, 0), (1, 6, 1800), (1, 8, 3600), (1, 9, 3600), (1, 1, 5401), (2, 8, 10), (2, 5, 11)]
    got = visit_frame(spark.createDataFrame(rows, "userid long, actionType int, actionTime long"))
    assert {tuple(r) for r in got.collect()} == {(1, 0, 3600, 4, 8, 3600), (1, 5401, 5401, 1, None, None), (2, 10, 11, 2, 8, 0)}


def test_correlation_skips_missing_values_and_constants(spark):
    rows = [("a", 1, 1.0, 5.0, None), ("b", 0, 0.0, 5.0, None), ("c", 1, None, 5.0, None), ("d", None, 9.0, 1.0, 1.0)]
    got = feature_correlation(spark.createDataFrame(rows, "uid string, y int, f double, same double, none double"), "y")
    rows = {r.feature: (r.user_count, round(r.missing_share, 4), r.correlation) for r in got.collect()}
    assert rows == {"f": (2, 0.3333, 1.0), "same": (3, 0.0, None), "none": (0, 1.0, None)}
