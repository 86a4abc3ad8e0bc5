"""License scans through a positional index of rare licence words.

A template is a licence notice with a mandatory key phrase.  The index holds,
for every word of a key phrase, the templates and places where it stands.  In
a file, the key phrase's rarest word by document frequency gives the possible
starts; its other words, rarest first, are intersected with them by relative
position.  What is left are the places where the whole phrase stands.  There
the rest of the notice is looked for near its places, which gives the score.

Defined results: a null or empty text has no words, no places, empty labels and
score 0; rows with equal ids are judged one by one; an empty table gives an
empty result; columns other than the id and the text are ignored.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from behavio.llm.tables import read_table

# Short names of licences, and the label of each.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Notices: label, key phrase that must stand in full, words that follow it.
NOTICES = [
    ("gpl-3", "gnu general public license version 3", ""),
    ("gpl-2", "gnu general public license version 2", ""),
    ("lgpl", "gnu lesser general public license", ""),
    ("agpl", "gnu affero general public license", ""),
    ("gpl", "this program is free software",
     "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("apache-2", "apache license version 2 0", ""),
    ("apache", "you may not use this file except in compliance with the license", "you may obtain a copy of the license at"),
    ("cc-by-sa", "cc by sa", ""),
    ("cc-by-nc", "cc by nc", ""),
    ("cc-by-nd", "cc by nd", ""),
    ("cc-by", "creative commons attribution", "international license"),
    ("mit", "permission is hereby granted free of charge",
     "to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("bsd", "redistribution and use in source and binary forms",
     "with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software", "for any purpose with or without fee is hereby granted"),
    ("mpl", "mozilla public license", "v 2 0"),
    ("unlicense", "free and unencumbered software released into the public domain", ""),
]
NEAR = 8  # words that may be added or missing between the key phrase and the rest of a notice
ENOUGH = 0.5  # share of a notice, by weight of its words, that makes a label

# A-Z in lower case; every other ASCII character but letters and digits parts words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


class Template(NamedTuple):
    label: str
    key: list[bytes]
    rest: list[bytes]
    named: bool  # one of the short names, counted place by place


TEMPLATES = [Template(label, name.encode().split(), [], True) for name, label in NAMES.items()] + [
    Template(label, key.encode().split(), rest.encode().split(), False) for label, key, rest in NOTICES]
VOCABULARY = frozenset(word for t in TEMPLATES for word in t.key + t.rest)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


def document_frequencies(docs: DataFrame) -> dict[bytes, int]:
    """In how many rows each licence word stands; a bounded list, as long as the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(VOCABULARY.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(run, "word binary, n long")
    return {bytes(r.word): r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def places(template: Template, found: dict[bytes, list[int]], weights: dict[bytes, float]) -> list[int]:
    """Where the template's key phrase stands, by intersecting the places of its words, rarest first."""
    starts: set[int] = set()
    for i, at in enumerate(sorted(range(len(template.key)), key=lambda at: -weights[template.key[at]])):
        shifted = {place - at for place in found.get(template.key[at], ())}
        starts = starts & shifted if i else shifted
        if not starts:
            break
    return sorted(starts)


def likeness(template: Template, start: int, found: dict[bytes, list[int]], weights: dict[bytes, float]) -> float:
    """Share of the notice, by weight, that stands near its place after a key phrase at ``start``."""
    key = present = sum(weights[word] for word in template.key)
    for place, word in enumerate(template.rest, start + len(template.key)):
        stands = found.get(word, [])
        after = bisect_left(stands, place - NEAR)
        if after < len(stands) and stands[after] <= place + NEAR:
            present += weights[word]
    return present / (key + sum(weights[word] for word in template.rest))


def scan(docs: DataFrame) -> DataFrame:
    """Per row: word count, places of the short names, labels of names and of notices, and the best score."""
    frequencies, rows = document_frequencies(docs), docs.count()
    weights = {word: log(1 + (rows + 1) / (frequencies.get(word, 0) + 1)) for word in VOCABULARY}

    def judged(text: bytes | None) -> tuple:
        words = words_of(text)
        found: dict[bytes, list[int]] = {}
        for place, word in enumerate(words):
            if word in VOCABULARY:
                found.setdefault(word, []).append(place)
        named, base, labels, best = [], set(), set(), 0.0
        for template in TEMPLATES:
            starts = places(template, found, weights)
            if not starts:
                continue
            if template.named:
                named += starts
                base.add(template.label)
            # Without more words to look for, one place is as good as all.
            score = max(likeness(template, start, found, weights) for start in (starts if template.rest else starts[:1]))
            best = max(best, score)
            if score >= ENOUGH:
                labels.add(template.label)
        return (len(words), len(named), min(named, default=None), max(named, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels | base)), best)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*(judged(text.as_py()) for text in batch.column(1)), strict=True) if batch.num_rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(values, kind) for values, kind in zip(columns, kinds.values(), strict=True))], ["doc_id", *kinds])

    kinds = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
             "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return scan(read_table(spark, data_dir, "documents"))
