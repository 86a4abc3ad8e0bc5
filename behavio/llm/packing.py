"""Best-fit packing of tokenised documents into training sequences.

The lengths of all pieces form a histogram, whose size does not grow with the
corpus.  A configuration is a set of lengths that fits one sequence; the
fewest sequences are a linear program over configurations.  It is solved by
multiplicative weights: every length has a price, a knapsack table gives the
dearest filling of any room at those prices, a share of the longer pieces is
laid out with such fillings, and lengths that lag behind become dearer.
Shares are whole sequences; what is left is rounded by best fit.  The plan
says for the n-th piece of each length where it goes; Spark numbers the pieces
and looks them up.

Defined results: a null or empty text is the end mark alone, one piece of one
token; repeated rows are packed once each; a longer document is cut so that
only its first piece may be shorter than a sequence; an empty table gives an
empty result; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from behavio.llm.tables import read_table, stored

END_ID = 0
BUCKETS = 64
ROUNDS = 12
# The split pattern and the special token of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@cache
def tokenizer(ranks: str) -> tiktoken.Encoding:
    """The byte-level tokenizer whose rank file is ``ranks``, loaded once per Python worker."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL)


@cache
def patient_tokenizer(ranks: str) -> tokenizers.Tokenizer:
    """The same tokenizer from the JSON file beside ``ranks``; slower, but no text is too much for it."""
    return tokenizers.Tokenizer.from_file(f"{os.path.splitext(ranks)[0]}.json")


def token_ids(text: str | None, ranks: str) -> np.ndarray:
    """Ids of a text, then the end mark."""
    try:
        ids = tokenizer(ranks).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:  # hundreds of thousands of white space characters in a row
        ids = patient_tokenizer(ranks).encode(text, add_special_tokens=False).ids
    return np.append(ids, END_ID).astype("<u4")


def pieces(docs: DataFrame, ranks: str, size: int) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = token_ids(text.as_py(), ranks)
                cuts = [0, *range(len(ids) % size or size, len(ids), size), len(ids)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], kind) for kind in kinds],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fillings(prices: np.ndarray, size: int) -> np.ndarray:
    """For each room up to ``size`` the length that the dearest filling takes first (0: leave it empty)."""
    best, first = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    lengths = np.flatnonzero(prices)
    values = prices[lengths]
    for room in range(1, size + 1):
        fits = np.searchsorted(lengths, room, "right")
        if fits:
            total = values[:fits] + best[room - lengths[:fits]]
            most = int(total.argmax())
            if total[most] > best[room - 1]:
                best[room], first[room] = total[most], lengths[most]
                continue
        best[room], first[room] = best[room - 1], -1  # one token stays empty
    return first


def filled(head: int, first: np.ndarray, left: np.ndarray) -> Counter | None:
    """``head`` with the dearest filling of the room beside it, if that is full and no length has run out."""
    need, room = Counter([head]), len(first) - 1 - head
    while room:
        length = int(first[room])
        if length < 1:
            return None
        need[length] += 1
        room -= length
    return need if all(left[n] >= k for n, k in need.items()) else None


def best_fit(left: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """Lay out the remaining pieces, longest first, each in the tightest room; equal sequences move together."""
    rooms: list[list[tuple[list[int], int]]] = [[] for _ in range(size + 1)]
    for length in np.flatnonzero(left)[::-1].tolist():
        count, room = int(left[length]), length
        while count:
            while room < size and not rooms[room]:
                room += 1
            lengths, times = rooms[room].pop() if room < size else ([], count // (size // length) or 1)
            fit = min(size // length, count) if room == size else 1
            used = min(times, count // fit)
            if times > used:
                rooms[room].append((lengths, times - used))
            rooms[(room if lengths else size) - fit * length].append((lengths + [length] * fit, used))
            count -= used * fit
    return [group for groups in rooms for group in groups]


def configurations(counts: np.ndarray, size: int, rounds: int = ROUNDS) -> list[tuple[list[int], int]]:
    """Sets of lengths with how many sequences take each; together they hold ``counts[length]`` pieces of every length.

    Each round lays out a share of the longer pieces in sequences without an
    empty place.  What no round could place so is rounded by best fit.  If best
    fit alone needs fewer sequences, its layout is taken.
    """
    left, weights, found = counts.astype(np.int64).copy(), np.ones(size + 1), []
    for step in range(rounds - 1):
        first = fillings(np.where(left > 0, np.arange(size + 1) ** 1.1 * weights, 0), size)
        for head in np.flatnonzero(left)[: : -1].tolist():
            if 2 * head <= size:
                break
            goal = int(counts[head]) * (2 * rounds - step - 1) // (2 * rounds)
            while left[head] > goal and (need := filled(head, first, left)):
                times = min(min(int(left[n]) // k for n, k in need.items()), -(-int(left[head] - goal) // need[head]))
                found.append((sorted(need.elements(), reverse=True), times))
                for n, k in need.items():
                    left[n] -= k * times
        if not left.any():
            break
        behind = np.divide(left, counts, out=np.zeros(size + 1), where=counts > 0)
        weights *= np.exp(behind - behind[left > 0].mean())
    return min(found + best_fit(left, size), best_fit(counts, size), key=lambda plan: sum(times for _, times in plan))


def pack(docs: DataFrame, ranks: str, size: int = 2048) -> DataFrame:
    """The pieces of all documents with their ``sequence_id`` and ``offset`` in it.

    Pieces of one length are numbered within buckets, so a length that very
    many documents share is spread over tasks.  The driver sees only the number
    of pieces by length and bucket (at most ``size`` x 64) and the plan.
    """
    cut = stored(pieces(docs, ranks, size).withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(BUCKETS)).cast("int")))
    numbers = np.zeros((size + 1, BUCKETS), np.int64)
    for row in cut.groupBy("length", "bucket").count().toLocalIterator():
        numbers[row.length, row.bucket] = row["count"]
    before = np.cumsum(numbers, axis=1) - numbers

    placed, starts, sequences, offsets, sequence = np.zeros(size + 1, np.int64), [], [], [], 0
    for lengths, times in configurations(numbers.sum(1), size):
        offset = 0
        for length in lengths:
            starts.append((length, int(placed[length])))
            sequences.append(sequence)
            offsets.append(offset)
            placed[length] += times
            offset += length
        sequence += times
    starts = np.array(starts, np.int64).reshape(-1, 2)
    order = np.lexsort((starts[:, 1], starts[:, 0]))
    starts, sequences, offsets = starts[order], np.array(sequences, np.int64)[order], np.array(offsets, np.int64)[order]
    firsts = np.searchsorted(starts[:, 0], np.arange(size + 2))
    plan = cut.sparkSession.sparkContext.broadcast((before, starts[:, 1].copy(), sequences, offsets, firsts))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, starts, sequences, offsets, firsts = plan.value
        for batch in batches:
            length, bucket, number = (batch[name].to_numpy() for name in ("length", "bucket", "number"))
            number = before[length, bucket] + number - 1
            at = np.empty(len(length), np.int64)
            for n in np.unique(length).tolist():
                own = length == n
                at[own] = firsts[n] + np.searchsorted(starts[firsts[n]:firsts[n + 1]], number[own], "right") - 1
            kept = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            yield kept.append_column("sequence_id", pa.array(sequences[at] + number - starts[at])).append_column("offset", pa.array(offsets[at]))

    in_bucket = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    return cut.withColumn("number", F.row_number().over(in_bucket)).mapInArrow(
        look_up, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document and its place in sequences of 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
