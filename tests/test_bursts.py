"""Busiest spans against a count of every span."""

import random

from behavio.plans import bursts


def test_bursts_equal_a_count_of_every_span(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["a", "a", "a", "b", None]), f"u{draw.randrange(9)}", draw.randrange(400)) for _ in range(300)]
    rows += [("tie", "u1", 100), ("tie", "u1", 149), ("tie", "u2", 150), ("one", None, 7)]
    want = []
    for vid in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == vid]
        spans = [(-sum(t <= at < t + 50 for _, _, at in own), t) for _, _, t in own]
        events, start = min(spans)
        want.append((vid, start, -events, len({u for _, u, at in own if start <= at < start + 50} - {None})))
    log = spark.createDataFrame(rows, "vid string, uid string, behavior_ms long")
    assert {tuple(r) for r in bursts.view_bursts(log, 50).collect()} == set(want)
    assert bursts.view_bursts(log.limit(0)).count() == 0


def test_events_move_once_before_their_spans_are_counted(spark, capsys):
    log = spark.createDataFrame([("a", "u", 1), ("a", "v", 60)], "vid string, uid string, behavior_ms long")
    bursts.view_bursts(log, 50).explain()
    spans = capsys.readouterr().out.split("Union")[1]
    assert spans.count("Exchange") == 2  # one for the ends and one for the beginnings of spans
