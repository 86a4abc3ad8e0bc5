"""Spelling variants against a comparison of all pairs of words."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from behavio.llm import spelling


def variants_of(word, alphabet):
    """Every text one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in alphabet}
            | {a + c + b for a, b in cuts for c in alphabet}) - {word}


def plain(texts, times):
    counts = Counter(word for t in texts for word in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {word: count for word, count in counts.items() if len(word) >= 7 and count >= 2}
    alphabet = set("".join(n))
    rows = {}
    for word in n:
        near = [v for v in variants_of(word, alphabet) if v in n]
        best = min(near, key=lambda v: (-n[v], v), default=None)
        form = best if near and n[best] >= times * n[word] else None
        rows[word] = [word, form, n[word], len(near), n.get(form)]

    def root(word):
        return root(rows[word][1]) if rows[word][1] else word

    return sorted((word, str(form), root(word), *rest) for word, form, *rest in rows.values())


def made_up_texts(rng):
    words = ["".join(rng.choices("enistÉéÿzfj", k=rng.randint(6, 10))) for _ in range(40)]
    words += ["a" * 300 + "b" * 40, "e" * 60]
    for word in rng.choices(words, k=600):  # chains of edits
        for _ in range(rng.randint(1, 3)):
            i = rng.randint(0, len(word))
            word = word[:i] + rng.choice(["", "e", "n", "é", "Z"]) + word[i + rng.randint(0, 1):]
        words += [word] * int(2 * rng.paretovariate(0.5) % 500 + 1)
    rng.shuffle(words)
    return [rng.choice([" ", "-", "_", "1"]).join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", "...", "Ωmegas"]


@pytest.mark.parametrize(("subtree", "tile"), [(50_000, 500_000), (20, 30)])
def test_variants_equal_a_plain_search(spark, monkeypatch, subtree, tile):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (subtree, tile))
    texts = made_up_texts(Random(8))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    got = sorted((r.word, str(r.form), r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs, times=3).collect())
    assert got == plain(texts, 3)
    assert any(r[1] not in ("None", r[2]) for r in got)  # some forms have forms


def test_one_edit():
    rng = Random(4)
    for _ in range(3000):
        a, b = ("".join(rng.choices("ab", k=rng.randint(1, 5))) for _ in "12")
        if a != b and abs(len(a) - len(b)) < 2:
            assert spelling.one_edit(a.encode(), b.encode()) == (b in variants_of(a, "ab")), (a, b)


def test_pairs_of_the_trie_are_those_within_the_budget(monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 50)
    rng = np.random.default_rng(6)
    counts = np.zeros((120, spelling.LEVELS), np.int64)
    counts[:, [0, 5, -1]] = rng.integers(0, 4, (120, 3))
    counts = counts[np.lexsort(counts.T[::-1])]
    home = rng.random(120) < 0.5
    got = sorted((a, b) for x, y in spelling.candidates(counts, home) for a, b in zip(x.tolist(), y.tolist(), strict=True)
                 if home[a] or home[b])
    change = counts[None] - counts[:, None]
    close = (np.clip(change, 0, None).sum(2) <= 1) & (np.clip(-change, 0, None).sum(2) <= 1)
    assert got == [(a, b) for a in range(120) for b in range(a + 1, 120) if close[a, b] and (home[a] or home[b])]


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
