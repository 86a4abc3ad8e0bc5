"""SimHash near-duplicates, found through the binary Golay code.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it set.  Two fingerprints are linked when they differ in at most
three bits.  To find such pairs without comparing all of them, a fingerprint
gets a few keys such that linked fingerprints always share one:

* The 64 bits form a ring of four 16-bit blocks.  Three errors leave a block
  free of errors, and among the error-free blocks there is always one where
  the 23 bits after it hold at most two of the errors.
* The perfect Golay code (23, 12) decodes those 23 bits.  Two words at most
  two bits apart always share a codeword within four bits of both, and a word
  has one or six such codewords.

A key is therefore (block number, block, codeword): about 21 keys a
fingerprint, each of 30 bits.

Defined results: a null or blank text has fingerprint zero and is linked like
any other; a text shorter than a shingle counts as one shingle; repeated rows
fall into one group; an empty table gives an empty result; columns other than
the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from behavio.llm.graph import components
from behavio.llm.tables import read_table, sorted_groups, stored, tiled

MAX_BITS = 3
SEED = 42
BLOCKS, BLOCK_BITS = 4, 16
WORD_BITS, CHECK_BITS = 23, 11
GENERATOR = 0b101011100011  # of the (23, 12) Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def simhash(text: bytes | None, width: int) -> int:
    """The 64-bit fingerprint of a UTF-8 text over shingles of ``width`` words."""
    words = (text or b"").lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(width, len(words))
    starts, ends = (ends - lengths)[: len(words) - width + 1], ends[width - 1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        spans = zip(starts[at:at + (1 << 16)].tolist(), ends[at:at + (1 << 16)].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(starts)).tolist())


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` as a signed long, one row per row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), width) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fingerprint long")


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words modulo the generator: equal for words that differ by a codeword."""
    rest = words.copy()
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - CHECK_BITS), 0)
    return rest


def error_patterns() -> np.ndarray:
    """For each syndrome the error patterns of up to four bits: one or six, padded with -1."""
    patterns = np.array([sum(1 << i for i in bits) for n in range(5) for bits in combinations(range(WORD_BITS), n)])
    table, used = np.full((1 << CHECK_BITS, 6), -1), np.zeros(1 << CHECK_BITS, int)
    for pattern, syndrome in zip(patterns.tolist(), syndromes(patterns).tolist(), strict=True):
        table[syndrome, used[syndrome]] = pattern
        used[syndrome] += 1
    return table


def golay_keys(prints: np.ndarray, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``prints`` (unsigned) and their keys; prints three bits apart or less share a key."""
    at, keys = [], []
    for block in range(BLOCKS):
        turn = np.uint64(block * BLOCK_BITS)
        ring = prints >> turn | prints << (np.uint64(64) - turn) if block else prints
        exact = (ring & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)
        word = (ring >> np.uint64(BLOCK_BITS) & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)
        errors = patterns[syndromes(word)]
        row, column = np.nonzero(errors >= 0)
        codeword = (word[row] ^ errors[row, column]) >> CHECK_BITS
        at.append(row)
        keys.append((block << BLOCK_BITS | exact[row]) << (WORD_BITS - CHECK_BITS) | codeword)
    return np.concatenate(at), np.concatenate(keys)


def links(prints: DataFrame, bits: int = MAX_BITS, tile: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at most ``bits`` (up to 3) bits apart.

    ``prints`` holds distinct fingerprints.  Those that share a key are compared
    in tiles; a tile gives one link for each member of a connected set, to its
    smallest member, so large sets don't grow into all their pairs.
    """
    patterns = error_patterns()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy()
            at, keys = golay_keys(found.view(np.uint64), patterns)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(found[at])], ["key", "fingerprint"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["key", "first", "second"]):
            left = np.unique(group["fingerprint"].to_numpy()).view(np.uint64)
            members, roots = [], []
            while left.size:
                root, left = left[0], left[1:]
                reached = [root]
                while reached and left.size:
                    near = np.bitwise_count(left ^ reached.pop()) <= bits
                    reached.extend(left[near])
                    members.extend(left[near])
                    roots.extend([root] * int(near.sum()))
                    left = left[~near]
            if members:
                yield pa.RecordBatch.from_arrays([pa.array(np.array(x, np.uint64).view(np.int64)) for x in (members, roots)], ["a", "b"])

    keys = prints.select("fingerprint").mapInArrow(keyed, "key long, fingerprint long")
    return tiled(keys, "key", "fingerprint", tile).select("key", "first", "second", "fingerprint").mapInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a signed long) and ``component_id``, the smallest ``doc_id`` reachable by links."""
    prints = stored(fingerprints(docs, width))
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    found = components(links(nodes, bits)).withColumnRenamed("node", "fingerprint")
    grouped = nodes.join(found, "fingerprint")
    firsts = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = stored(found.join(firsts, "root").select("fingerprint", "component_id"))
    classes = stored(nodes.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate class of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
