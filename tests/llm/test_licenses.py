"""License scans against a regular expression for every phrase."""

import re
from random import Random

from behavio.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [(i, label) for name, label in licenses.NAMES.items() for i in range(len(words))
            if words[i:i + len(name.split())] == name.split()]
    starts = [i for i, _ in hits]
    return len(words), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in hits}))


def test_places_equal_a_plain_search(spark):
    # Made-up texts from the words of the phrases, so that many places overlap or nearly match.
    rng = Random(3)
    parts = ["GNU", "general", "Public", "license", "Apache", "CC", "BY", "MIT", "é", "x9", "-", ". ", "\x7f", "Ä_ß"]
    texts = [rng.choice([" ", "\n", "/"]).join(rng.choices(parts, k=rng.randint(0, 400))) for _ in range(300)]
    texts += [None, "", " \t", "MIT License " * 40_000, "MİT License", "mit licenseé", "CC-BY", "the GNU General\nPublic, License."]
    docs = spark.createDataFrame([(i % 300, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = licenses.scan(docs).collect()
    assert sorted(map(str, ((r.doc_id, *r[1:6]) for r in got))) == sorted(str((i % 300, *plain(t))) for i, t in enumerate(texts))
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def test_notices_give_labels_of_their_own(spark):
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              "documentation files (the \"Software\"), to deal in the Software without restriction")
    texts = [notice, notice[:45], "This work is under the GNU General Public License, version 3.", "CC BY-NC 4.0", "free of charge"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan(docs).collect()}
    assert [got[i].labels for i in range(5)] == ["mit", "", "gpl,gpl-3", "cc-by,cc-by-nc", ""]
    assert got[0].score == 1 and 0 < got[1].score < licenses.ENOUGH and got[4].score == 0


def test_empty_table(spark):
    assert licenses.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
