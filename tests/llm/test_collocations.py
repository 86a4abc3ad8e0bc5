"""Collocations against plain counting."""

import re
from collections import Counter
from random import Random

import pytest

from behavio.llm import collocations


def plain(rows, least, covered, top):
    """Made by the definition: every phrase counted at every place."""
    result = []
    for lang in {lang or "und" for lang, _ in rows}:
        f, n = Counter(), 0
        for text in (text or "" for other, text in rows if (other or "und") == lang):
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text)):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                f.update(tuple(words[i:i + size]) for size in (1, 2, 3, 4) for i in range(len(words) - size + 1))
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and p in [q[i:i + len(p)] for i in range(len(q))] for q, b in phrases.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("batch", [10_000, 7])
def test_phrases_equal_plain_counting(spark, batch):
    rng = Random(11)
    words = ["Of", "the", "of", "new", "York", "new\x01", "é", "É", "\x00", "in", "city", "x y", "rare%d"]
    ends = [" "] * 12 + [". ", "\t", "\n", "\r\n", "  ", "!", "\x0b"]
    texts = ["".join((w % rng.randint(0, 99) if "%" in w else w) + rng.choice(ends)
                     for w in rng.choices(words, [9, 9, 5, 4, 4, 1, 2, 1, 1, 3, 2, 1, 9], k=rng.randint(0, 120))) for _ in range(150)]
    rows = [(rng.choice(["en", "en", "en", None, "und", "fr"]), t) for t in texts] + [("en", None), (None, ""), ("de", " . "), ("it", "a b"), ("es", "a"), ("en", "new york city " * 3000)]
    docs = spark.createDataFrame([(i, *row, "x") for i, row in enumerate(rows)], "doc_id long, lang string, text string, phrase string")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)  # small: many phrases cross the ends of batches
    try:
        got = [tuple(r) for r in collocations.collocations(docs, least=5, covered=80, top=60).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert sorted(got) == plain(rows, 5, 80, 60)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
