"""Spelling variants, found in a trie of letter counts.

Letters fall into groups; a word is a vector that says how many of its letters
are in each group.  One changed letter raises at most one count by one and
lowers at most one by one.  The vectors form a trie, one level for each group.
It is searched depth first against itself: a pair of nodes goes down to those
pairs of children whose counts are equal, or differ by one while that surplus
or deficit is unspent.  The words of the leaves reached are compared letter by
letter.

The trie is cut into subtrees, below as many levels as it takes to make the
largest one small.  A word also visits the subtrees that its budget reaches,
so every subtree is searched in a task of its own.  Subtrees that are still too
large are compared in tiles.

Defined results: a null or empty text has no words; repeated rows count each
time; a word without near words has no form and is its own root; an empty table
gives an empty result; columns other than the text are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from behavio.llm.tables import sorted_groups, stored, tiled

RUN_OF_LETTERS = re.compile("[a-zÀ-ÿ]+")

# Letters of each level of the trie; the last level has all others.
GROUPS = ["e", "n", "i", "a", "r", "t", "s", "o", "u", "l", "d", "c", "m", "p", "g", "h", "é", "èê", "àâç", "äöüß", "bvw", "fjkq"]
LEVELS = len(GROUPS) + 1
CUT = range(2, 8)  # levels above the subtrees: at least and at most
SUBTREE = 25_000  # words of a subtree, beyond which the trie is cut one level deeper
TILE = 500_000  # words and visitors compared in one task
BLOCK = 1 << 20  # pairs that are looked at together
WIDTH = 48  # longer words are compared one pair at a time


def word_counts(docs: DataFrame, least_length: int) -> DataFrame:
    """``word`` and ``n`` of all runs of letters of at least ``least_length``, with A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0):
                found.update(RUN_OF_LETTERS.findall((text.as_py() or b"").lower().decode()))  # of bytes: A-Z only
            kept = {word: n for word, n in found.items() if len(word) >= least_length}
            yield pa.RecordBatch.from_arrays([pa.array(list(kept), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How many letters of each level (columns) each Latin-1 word (rows) has."""
    level = np.full(256, len(GROUPS))
    for i, letters in enumerate(GROUPS):
        level[list(letters.encode("latin-1"))] = i
    rows = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    cells = rows * LEVELS + level[np.frombuffer(b"".join(words), np.uint8)]
    return np.minimum(np.bincount(cells, minlength=len(words) * LEVELS).reshape(-1, LEVELS), 255).astype(np.uint8)


def expanded(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The numbers 0 to size - 1 for each of ``sizes``, as positions in it and numbers, in blocks."""
    ends = np.cumsum(sizes)
    for start in range(0, int(ends[-1]) if len(ends) else 0, BLOCK):
        place = np.arange(start, min(start + BLOCK, ends[-1]))
        at = np.searchsorted(ends, place, "right")
        yield at, place - (ends - sizes)[at]


def candidates(counts: np.ndarray, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows, each once, whose counts have at most one surplus and one deficit of one.

    ``counts`` is sorted, so a node of the trie is a range of rows.  Only pairs
    with a row at ``home`` are wanted.
    """
    new = np.ones(counts.shape, bool)
    new[1:] = np.logical_or.accumulate(counts[1:] != counts[:-1], axis=1)
    starts = [np.array([0]), *map(np.flatnonzero, new.T)]
    # Nodes of a level, each by its parent and its count; the keys are in sorted order.
    keys = [np.searchsorted(above, below, "right") - 1 << 16 | counts[below, i].astype(np.int64) + 1
            for i, (above, below) in enumerate(zip(starts, starts[1:], strict=False))]
    lived_in = [np.logical_or.reduceat(home, nodes) for nodes in starts[1:]]
    ends = np.append(starts[-1], len(counts))
    root = np.array([0])
    search = [(0, root, root, root)]
    while search:
        level, a, b, spent = search.pop()
        if level == LEVELS:
            across = ends[b + 1] - ends[b]
            for at, number in expanded((ends[a + 1] - ends[a]) * across):
                x, y = ends[a[at]] + number // across[at], ends[b[at]] + number % across[at]
                yield x[x < y], y[x < y]
            continue
        first = np.searchsorted(keys[level], a << 16)
        for at, number in expanded(np.searchsorted(keys[level], a + 1 << 16) - first):
            child = first[at] + number
            below = []
            for change, cost in ((0, 0), (1, 1), (-1, 2)):
                wanted = (b[at] << 16 | keys[level][child] & 0xFFFF) + change
                other = np.minimum(np.searchsorted(keys[level], wanted), len(keys[level]) - 1)
                met = (spent[at] & cost == 0) & (keys[level][other] == wanted) & (child <= other)
                met &= lived_in[level][child] | lived_in[level][other]
                below.append((child[met], other[met], spent[at[met]] | cost))
            search.append((level + 1, *map(np.concatenate, zip(*below, strict=True))))


def one_edit(a: bytes, b: bytes) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``, another word."""
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


def verified(words: list[bytes], lengths: np.ndarray, ends: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs are one edit apart; ``ends`` holds the words from both ends, padded with zeros."""
    longest = np.maximum(lengths[a], lengths[b])
    near = np.zeros(len(a), bool)
    for above, width in ((0, 12), (12, WIDTH)):
        for at in np.array_split(np.flatnonzero((longest > above) & (longest <= width)), len(a) // 50_000 + 1):
            same = sum((side[a[at], :width] != side[b[at], :width]).argmax(1) for side in ends)
            near[at] = same >= longest[at] - 1
    for at in np.flatnonzero(longest > WIDTH):
        near[at] = one_edit(words[a[at]], words[b[at]])
    return near


def near_in_tile(words: list[str], n: np.ndarray, home: np.ndarray, block: np.ndarray | None) -> pa.RecordBatch:
    """Near words of a tile with at least one of each two at ``home``, and in different blocks if there are blocks."""
    text = [word.encode("latin-1") for word in words]
    counts = letter_counts(text)
    order = np.argsort(counts.view(f"S{LEVELS}").ravel())
    text = [text[i] for i in order]
    ends = [np.array(part, f"S{WIDTH + 1}").view(np.uint8).reshape(-1, WIDTH + 1) for part in (text, [word[::-1] for word in text])]
    lengths = np.fromiter(map(len, text), np.int64, len(text))
    found = [np.zeros((2, 0), np.int64)]
    for a, b in candidates(counts[order], home[order]):
        if block is not None:
            met = block[order[a]] != block[order[b]]
            a, b = a[met], b[met]
        near = verified(text, lengths, ends, a, b)
        found.append(np.stack([a[near], b[near]]))
    a, b = np.concatenate(found, axis=1)
    a, b = np.append(a, b), np.append(b, a)
    place = {i: rank for rank, i in enumerate(sorted(set(b.tolist()), key=text.__getitem__))}
    by_word = np.lexsort((np.fromiter(map(place.__getitem__, b.tolist()), np.int64, len(b)), -n[order[b]], a))
    a, first, times = np.unique(a[by_word], return_index=True, return_counts=True)
    best = order[b[by_word][first]]
    return pa.RecordBatch.from_arrays(
        [pa.array([words[i] for i in order[a]], pa.string()), pa.array(times), pa.array(n[best]), pa.array([words[i] for i in best], pa.string())],
        ["word", "n_near", "near_n", "near"])


def near_words(words: DataFrame, subtree: int = SUBTREE, tile: int = TILE) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``n`` negated, ``word``: the most frequent near word) where there are any.

    ``words`` holds distinct words and their ``n``.
    """
    counts = [F.least(F.length("word") - F.length(F.translate("word", letters, "")), F.lit(254)).cast("long").alias(f"c{i}")
              for i, letters in enumerate(GROUPS[: CUT[-1]])]
    counted = words.select("word", "n", *counts)
    for cut in CUT:
        home = sum(F.col(f"c{i}") * 256 ** (cut - 1 - i) for i in range(cut))
        largest = counted.groupBy(home.alias("subtree")).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= subtree:
            break
    # One letter more in group i, and one less or not in a later group: the subtrees with larger numbers in reach.
    steps = [(256 ** (cut - 1 - i) - (256 ** (cut - 1 - j) if j < cut else 0), F.col(f"c{j}") > 0 if j < cut else F.lit(True))
             for i in range(cut) for j in range(i + 1, cut + 1)]
    visits = F.array_compact(F.array(home, *(F.when(able, home + step) for step, able in steps)))
    rows = counted.select("word", "n", F.posexplode(visits).alias("visit", "subtree"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["subtree", "first", "second"]):
            home = group["visit"].to_numpy() == 0
            if home.any():
                apart = group["first"][0] != group["second"][0]  # words of one block meet in its own tile
                text = group["word"].to_pylist()
                yield near_in_tile(text, group["n"].to_numpy(), home, group["block"].to_numpy() if apart else None)

    tiles = tiled(rows, "subtree", "word", tile).select("subtree", "first", "second", "block", "visit", "word", "n")
    found = tiles.mapInArrow(run, "word string, n_near long, near_n long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))


def spelling_variants(docs: DataFrame, least_length: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """Every word with its ``form``, the near word that is most frequent, if ``times`` as frequent as the word.

    ``root`` is where the forms of forms end.
    """
    words = stored(word_counts(docs, least_length).where(F.col("n") >= least))
    better = -F.col("best.n") >= times * F.col("n")
    found = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(better, F.col("best.word")).alias("form"), F.when(better, -F.col("best.n")).alias("form_n")))
    roots = found.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while (roots := stored(roots)).where("moved").limit(1).count():  # each time twice as far
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
