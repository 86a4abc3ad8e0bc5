"""Packing: exact ids, whole documents, gapless sequences, few of them."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from behavio.llm import packing

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def slow():
    return Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))


def plain_ids(slow, text):
    return [*slow.encode(text or "", add_special_tokens=False).ids, 0]


def test_ids_equal_those_of_the_vocabulary_file(slow):
    draw = random.Random(3)
    parts = ["a", "The", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x85", " ", "　", "​", "᠎", "'s", "'LL", "é", "é", "漢字", "😀", "9", "½", "_", "<|endoftext|>",
             "<|", "\x00", "\x1c", "﻿", "...", "word" * 9]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(12)))
        assert packing.token_ids(text, RANKS).tolist() == plain_ids(slow, text), repr(text)


def test_very_long_white_space(slow):
    text = "a" + " " * 1_000_000 + "b\n"
    assert packing.token_ids(text, RANKS).tolist() == plain_ids(slow, text)


def test_never_more_sequences_than_best_fit():
    draw = np.random.default_rng(8)
    for _ in range(20):
        counts = np.append(0, draw.integers(0, 30, 64) * (draw.random(64) < draw.random()))
        plan = packing.configurations(counts, 64)
        assert sum(times for _, times in plan) <= sum(times for _, times in packing.best_fit(counts, 64))
        placed = np.zeros(65, np.int64)
        for lengths, times in plan:
            np.add.at(placed, lengths, times)
            assert sum(lengths) <= 64
        assert (placed == counts).all()


def test_rows_come_back_whole_and_sequences_have_no_gaps(spark, slow):
    draw = random.Random(4)
    texts = [" ".join(draw.choices(["red", "green", "blue", "seven"], k=draw.choice([0, 1, 3, 20, 60, 63, 64, 65, 300]))) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7])] * 40 + [(900, None), (901, ""), (902, "long " * 50_000), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, length int")
    got = packing.pack(docs, RANKS, 64).collect()

    cut = []
    for doc_id, text in rows:
        ids = plain_ids(slow, text)
        ends = [*range(len(ids), 0, -64)][::-1]
        for piece, end in enumerate(ends):
            start = 0 if piece == 0 else ends[piece - 1]
            cut.append((doc_id, piece, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())))
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(key, cut)) == sorted(key(r[:5]) for r in got)

    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64
    assert len(places) <= 1.02 * sum(r.length for r in got) / 64 + 1
    assert packing.pack(docs.limit(0), RANKS, 64).count() == 0


def test_lengths_that_fit_no_other_stay_alone():
    counts = np.zeros(65, np.int64)
    counts[[40, 33, 64]] = 5, 4, 3
    assert sum(times for _, times in packing.configurations(counts, 64)) == 12
    counts[[24, 31]] = 5, 4
    assert sum(times for _, times in packing.configurations(counts, 64)) == 12
