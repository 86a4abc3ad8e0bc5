"""Sequence operators against brute-force Python over small made-up sequences."""

from collections import defaultdict

from pyspark.sql import functions as F

from behavio.operators.sequence import numbered, suffix_next_rates, with_gaps
from conftest import assert_same_rows

# Made-up action sequences: a short one, one with repeats, a single action and
# two rows sharing a time (broken by the second order column).
ROWS = [
    ("a", 1, "1"), ("a", 2, "2"), ("a", 3, "8"), ("a", 4, "1"), ("a", 5, "2"),
    ("b", 10, "1"), ("b", 11, "2"), ("b", 12, "8"), ("b", 13, "2"), ("b", 14, "8"), ("b", 15, "2"),
    ("c", 7, "2"),
    ("d", 5, "1"), ("d", 5, "2"), ("d", 9, "8"),
]


def brute_rates(rows, target, max_n):
    seqs = defaultdict(list)
    for k, t, tok in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        seqs[k].append(tok)
    occ, hits = defaultdict(int), defaultdict(int)
    for s in seqs.values():
        for n in range(1, max_n + 1):
            for i in range(n - 1, len(s)):
                ctx = tuple(s[i - n + 1:i + 1])
                occ[ctx] += 1
                if i + 1 < len(s) and s[i + 1] == target:
                    hits[ctx] += 1
    out = []
    for k, s in seqs.items():
        rates = []
        for n in range(1, max_n + 1):
            ctx = tuple(s[-min(n, len(s)):])
            rates.append(hits[ctx] / occ[ctx])
        out.append((k, *rates))
    return out


def test_suffix_next_rates_match_brute_force(spark):
    df = spark.createDataFrame(ROWS, "k string, t int, tok string")
    got = suffix_next_rates(df, "k", [F.col("t"), F.col("tok")], "tok", "8", 4)
    assert got.columns == ["k"] + [f"suffix_rate_{n}" for n in range(1, 5)]
    assert_same_rows([tuple(r) for r in got.collect()], brute_rates(ROWS, "8", 4))


def test_with_gaps_match_brute_force(spark):
    rows = [("a", 1000, 1), ("a", 3500, 0), ("a", 4000, 1), ("a", 4000, 1), ("b", 100, 0), ("c", 5, 1)]
    df = spark.createDataFrame(rows, "k string, ms long, played int")
    got = with_gaps(df, "k", "ms", [F.col("ms")], scale=1000.0, played=F.col("played") == 1)
    expected = []
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: r[1])
        last_played = None
        for i, (kk, ms, p) in enumerate(rs):
            gap = None if i == 0 else (ms - rs[i - 1][1]) / 1000.0
            pg = None
            if p == 1:
                pg = None if last_played is None else (ms - last_played) / 1000.0
                last_played = ms
            expected.append((kk, ms, p, gap, pg))
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_spread_gaps_equal_window_gaps_when_a_key_spans_slices(spark):
    import random

    from behavio.operators.sequence import spread_gaps

    rnd = random.Random(7)
    rows = []
    # Made-up events: one hot key holding most rows, a few small keys, a null
    # key, repeated times and null flags.
    for i in range(3000):
        rows.append(("hot", rnd.randint(0, 500) * 1000, f"v{rnd.randint(0, 9)}", rnd.choice([0, 1, None])))
    for k in ["a", "b", "zz"]:
        for i in range(rnd.randint(1, 40)):
            rows.append((k, rnd.randint(0, 50) * 1000, f"v{i}", rnd.choice([0, 1])))
    rows.append((None, 5000, "v1", 1))
    rows.append((None, 9000, "v2", 1))
    df = spark.createDataFrame(rows, "k string, ms long, vid string, p int")
    played = F.col("p") == 1
    want = with_gaps(df, "k", "ms", [F.col("ms"), F.col("vid"), F.col("p")], scale=1000.0, played=played)
    want_rows = [(r["k"], r["ms"], r["gap"], r["played_gap"]) for r in want.collect()]
    for span in (1000, 70_000, 10**9):
        got = spread_gaps(df, "k", "ms", ["vid", "p"], played, scale=1000.0, span=span)
        assert got.columns == ["k", "ms", "gap", "played_gap"]
        # Rows tied on all four columns are interchangeable; compare as multisets.
        assert_same_rows([tuple(r) for r in got.collect()], want_rows)


def test_numbered_gives_each_value_its_place(spark):
    values = [5, 3, 3, None, 9, 1, 7, 7, 7, -2] * 20
    got = numbered(spark.createDataFrame([(v,) for v in values], "v int").repartition(7), "v")
    assert [r.v for r in got.orderBy("position").collect()] == sorted(v for v in values if v is not None)
    assert sorted(r.position for r in got.collect()) == list(range(180))
    assert numbered(spark.createDataFrame([], "v int"), "v").count() == 0


def test_user_gaps_read_only_times_and_playback(spark, tmp_path, capsys):
    from behavio.plans.retention import gap_table

    # Made-up events, two of them at the same time.
    rows = [("u", 1000, "v1", 1.0), ("u", 4000, "v2", 0.0), ("u", 4000, "v1", 2.0), ("u", 9000, "v3", None), ("w", 5, "v1", 1.0)]
    spark.createDataFrame(rows, "uid string, behavior_ms long, vid string, video_playback_time double").write.parquet(f"{tmp_path}/log")
    gaps = gap_table(spark.read.parquet(f"{tmp_path}/log"))
    gaps.explain()
    assert "vid#" not in capsys.readouterr().out
    got = {r.uid: (r.gap_max, r.gap_mean, r.played_gap_min, r.played_gap_max) for r in gaps.collect()}
    assert got == {"u": (5.0, 8 / 3, 3.0, 5.0), "w": (None, None, None, None)}
