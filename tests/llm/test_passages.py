"""Repeated passages against a search of every stretch of words."""

import random

import numpy as np

from behavio.llm import passages


def test_windows_cover_every_stretch_once():
    rng = np.random.default_rng(1)
    for size in (10, 46, 200):
        order = rng.permutation(size)
        found = list(passages.compact_windows(order, 10))
        for start in range(size - 9):
            for end in range(start + 10, size + 1):
                smallest = start + order[start:end].argmin()
                assert sum(a <= start and end <= b and place == smallest for a, place, b in found) == 1


def test_passages_are_found_and_cut(spark):
    draw = random.Random(12)
    fresh = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    shared, edited, short = fresh(60), fresh(200), fresh(49)
    other = list(edited)
    for place in (60, 130):
        other[place] = "changed"
    texts = {
        1: fresh(100) + shared + fresh(30), 2: shared + fresh(10), 3: fresh(40) + [w.upper() for w in shared], 4: fresh(300), 5: edited + fresh(20), 6: fresh(20) + other,
        7: short + fresh(70), 8: fresh(70) + short, 9: fresh(2), 10: ["again"] * 5000 + fresh(50), 11: fresh(60) + ["again"] * 3000,
    }
    whole = fresh(400)
    texts |= {i: whole for i in range(100, 160)}
    rows = [(i, "\n ".join(words), i) for i, words in texts.items()] + [(200, None, 0), (201, "", 0), (None, "\n ".join(whole), 0), (4, "\n ".join(texts[4]), 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    found = passages.repeated_passages(docs)
    got = sorted(map(tuple, found.drop("text_print").collect()))
    want = [(2, 1, 0, 60), (3, 1, 40, 100), (6, 5, 20, 220), (11, 10, 60, 3060)] + [(i, 100, 0, 400) for i in range(101, 160)]
    assert got == sorted(want)

    cut = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect() if r.doc_id}
    assert cut[1] == "\n ".join(texts[1]) and cut[2].split() == texts[2][60:] and cut[3].split() == texts[3][:40]
    assert cut[6].split() == texts[6][:20] and cut[101] == "" and cut[100].split() == whole and cut[200] is None
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_texts_that_share_an_id(spark):
    draw = random.Random(6)
    fresh = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    shared = fresh(70)
    texts = [(1, shared + fresh(9)), (2, fresh(200) + shared), (2, fresh(20)), (2, shared + fresh(150)), (2, None)]
    docs = spark.createDataFrame([(i, words and " ".join(words), i, i) for i, words in texts], "doc_id long, text string, spans int, Spans_ int")
    cut = passages.without_passages(docs, passages.repeated_passages(docs))
    assert cut.columns == docs.columns
    want = [(1, texts[0][1]), (2, texts[1][1][:200]), (2, texts[2][1]), (2, texts[3][1][70:]), (2, [])]
    assert sorted((r.doc_id, (r.text or "").split()) for r in cut.collect()) == sorted(want)


def test_stretches_are_named_by_all_their_shingles():
    values = np.random.default_rng(2).integers(3, size=400).astype(np.uint64)
    for length in (1, 5, 8, 46):
        names = passages.stretch_hashes(values, length).tolist()
        plain = [tuple(values[i:i + length].tolist()) for i in range(len(values) - length + 1)]
        assert len(names) == len(plain) and len(set(names)) == len(set(plain)) == len(set(zip(names, plain, strict=True)))


def test_common_lines_do_not_hide_a_passage(spark):
    """Made-up texts: each passage is full of lines that earlier documents have too."""
    draw = random.Random(3)
    fresh = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    texts, want = {}, set()
    for i in range(40):
        lines = [fresh(14) for _ in range(3)]
        passage = fresh(4) + lines[0] + fresh(5) + lines[1] + fresh(5) + lines[2] + fresh(4)
        for j, line in enumerate(lines):
            texts[100 * i + j] = fresh(60) + line + fresh(60)
        texts[100 * i + 20] = fresh(30) + passage + fresh(30)
        texts[100 * i + 30] = fresh(50) + passage + fresh(10)
        want.add((100 * i + 30, 100 * i + 20, 50, 110))
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    assert set(map(tuple, passages.repeated_passages(docs).drop("text_print").collect())) == want


def test_passages_side_by_side_that_stand_apart_in_the_first_text():
    draw = random.Random(4)
    fresh = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    spans = lambda own, first: sorted(passages.shared_spans(*(passages.shingles(" ".join(words).encode()) for words in (own, first)), 46))
    one, two, line = fresh(80), fresh(60), fresh(10)
    assert spans(fresh(20) + one + two, one + fresh(300) + two) == [(20, 100), (100, 160)]
    assert spans(two + line, line + fresh(200) + two + fresh(5)) == [(0, 60)]
    edited = two[:20] + line + two[20:40] + ["changed"] + two[41:]
    assert spans(edited, line + fresh(99) + two[:20] + line + two[20:]) == [(0, 70)]
