"""Ingest of made-up raw log lines: validation, typing, repeats, quarantine."""

from pyspark.sql import functions as F

from behavio.sources.behavior_log import RAW_FIELDS, RAW_SCHEMA, failure_reason, ingest, read_text_log, type_valid


def line(**changes):
    # A made-up valid impression line; fields overridden per case.
    base = dict(
        uid="u1", gender="2", age="3", education="1", territory_code="900", whether_to_keep="1",
        installation_channel="101", vid="v1", classification="4", tag="a$b$", creator="c1",
        upload_time="1791946406", video_duration="8", show="-", click="0", recommended_type="1",
        video_playback_time="6.32", timestamp_of_behavior="1793194448336", comment="0", like="0",
        forward="-",
    )
    base.update(changes)
    return tuple(base[f] for f in RAW_FIELDS)


def test_ingest_validates_types_and_deduplicates(spark):
    rows = [
        line(),
        line(),                                   # exact repeat: counts once
        line(uid="u2", video_playback_time="NaN", tag="-"),
        line(uid="u3", video_playback_time="-", upload_time="-"),
        line(uid=""),                             # empty uid
        line(uid=None),                           # missing uid
        line(uid="u4", show="2"),                 # flag out of range
        line(uid="u5", click="1\n"),              # trailing line break
        line(uid="u6", timestamp_of_behavior="179319444833"),   # 12 digits
        line(uid="u7", video_duration="8.5", like="x"),  # first failing field wins
        line(uid="u8", video_playback_time="1e3"),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    typed, bad = ingest(raw)
    reasons = sorted((r["uid"] or "", r["reason"]) for r in bad.collect())
    assert reasons == sorted([
        ("", "uid"), ("", "uid"), ("u4", "show"), ("u5", "click"),
        ("u6", "timestamp_of_behavior"), ("u7", "video_duration"), ("u8", "video_playback_time"),
    ])
    got = {r["uid"]: r for r in typed.collect()}
    assert typed.count() == 3 and set(got) == {"u1", "u2", "u3"}
    assert got["u1"]["show"] is None and got["u1"]["forward"] is None
    assert got["u1"]["video_playback_time"] == 6.32 and got["u1"]["timestamp_of_behavior"] == 1793194448336
    assert got["u2"]["video_playback_time"] is None and got["u2"]["tag"] is None
    assert got["u3"]["upload_time"] is None
    # Every input line is either typed (before de-duplication) or quarantined.
    assert typed.count() + 1 + bad.count() == len(rows)
    assert typed.columns == RAW_FIELDS


def test_lines_are_dealt_before_repeats_are_looked_for(spark, capsys):
    # Made-up lines, one of them twice.
    raw = spark.createDataFrame([line(), line(), line(vid="v2")], RAW_SCHEMA)
    typed, _ = ingest(raw)
    typed.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
    assert sorted(r.vid for r in typed.collect()) == ["v1", "v2"]


def test_text_lines_are_split_once(spark, tmp_path, capsys):
    # Two made-up lines, one of them too short.
    (tmp_path / "log.txt").write_text("\t".join(line()) + "\nu1\t2\n")
    lines = read_text_log(spark, str(tmp_path))
    typed = type_valid(lines.withColumn("reason", F.coalesce("reason", failure_reason())))
    typed.explain()
    assert capsys.readouterr().out.count("split(value") == 1
    assert [r.uid for r in typed.collect()] == ["u1"]
    assert [r.uid for r in lines.where("reason = 'field_count'").collect()] == ["u1\t2"]
