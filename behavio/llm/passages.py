"""Passages that repeat, nearly or exactly, across documents.

A text is a row of shingles of five words.  Under a random order of shingles,
all stretches whose smallest shingle is the same one form a compact window;
the windows of a text are the nodes of a Cartesian tree, and those too short
for a passage are left out.  Two similar stretches have the same smallest
shingle under most orders, so their windows meet when they are joined on it.

A common line can be the smallest of many windows, so windows that several
documents have are named more closely.  Every stretch of the least length whose
windows are all shared is named by all its shingles, and joined to the first
document that has it: no exact copy is missed.  For near copies, stretches are
named by their smallest shingles under two orders, and joined to the first
document of that name and to the one before in a group of bounded size.
The texts of each pair are then compared, and a passage counts if the sets of
its shingles have a Jaccard similarity of at least 0.8.

Defined results: the document with the smallest id keeps a passage, all later
ones are reported, with the first document found to have the whole span;
repeats within one document are not; null and short texts have no passages;
rows that share an id are one document, and each of its texts is searched; rows without an id are left out; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from behavio.llm.tables import read_table, sorted_groups, stored, written

SHINGLE, WORDS, SIMILARITY = 5, 50, 0.8
ORDERS, AGREE = 4, 2
GROUP = 1000  # documents of one name that are sorted together
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SPREAD = np.random.default_rng(17).integers(1 << 62, size=(2, 8)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
SPAN = "doc_id long, first_doc_id long, start_word int, end_word int, text_print long"


def scattered(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value sent to another one that looks random."""
    values = (values ^ values >> np.uint64(31)) * SPREAD[1, 0]
    return (values ^ values >> np.uint64(29)) * SPREAD[1, 1] ^ values >> np.uint64(33)


def shingles(text: bytes | None) -> np.ndarray:
    """Hashes of all runs of five words; ASCII letters count as lower case."""
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(0, len(words) - SHINGLE + 1)
    found = np.zeros(count, np.uint64)
    for i in range(SHINGLE):
        found = scattered(found + hashes[i:count + i] * SPREAD[0, i])
    return found


def compact_windows(order: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Start, place of the smallest value, and end of each window of at least ``least`` places."""
    todo = [(0, len(order))] if len(order) >= least else []
    while todo:
        start, end = todo.pop()
        place = start + int(order[start:end].argmin())
        yield start, place, end
        if place - start >= least:
            todo.append((start, place))
        if end - place > least:
            todo.append((place + 1, end))


def named_windows(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows of a text under all orders: names (smallest shingle and order), and starts, places and ends."""
    ties = scattered(np.arange(len(values), dtype=np.uint64)) >> np.uint64(48)  # keep the tree shallow where a text repeats itself
    names, spans = [np.zeros(0, np.int64)], [np.zeros((0, 3), np.int64)]
    for turn in range(ORDERS if len(values) >= least else 0):
        order = scattered(values ^ SPREAD[0, turn]) >> np.uint64(16) << np.uint64(16)
        found = np.array(list(compact_windows(order | ties, least)))
        names.append((order[found[:, 1]] >> np.uint64(14) | np.uint64(turn)).astype(np.int64))
        spans.append(found)
    return np.concatenate(names), np.concatenate(spans)


def windows(texts: DataFrame, least: int) -> DataFrame:
    """``print, doc_id``: the names of each text's windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [np.unique(named_windows(shingles(text.as_py()), least)[0]) for text in batch.column(1)]
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(names)), list(map(len, names)))))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *names])), ids], ["print", "doc_id"])

    return texts.mapInArrow(run, "print long, doc_id long")


def stretch_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every stretch of ``length`` values, made of those of its halves."""
    if length == 1:
        return values
    half = stretch_hashes(values, length // 2)
    count = max(0, len(values) - length + 1)
    found = scattered(half[:count] * SPREAD[0, 5] + half[length // 2:][:count])
    return scattered(found * SPREAD[0, 6] + values[length - 1:]) if length % 2 else found


def text_print(text: bytes) -> int:
    """Tells the texts of rows that share an id apart."""
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def close_names(values: np.ndarray, shared: np.ndarray, least: int) -> np.ndarray:
    """Names of all stretches of ``least`` places in ``shared`` windows: odd by two smallest shingles, even by all shingles."""
    names, spans = named_windows(values, least)
    known = np.isin(names, shared)
    smallest = np.zeros((ORDERS, max(0, len(values) - least + 1)), np.uint64)  # by order and start of the stretch
    for name, (start, place, end) in zip(names[known].tolist(), spans[known].tolist(), strict=True):
        smallest[name & 3, max(start, place - least + 1):min(place, end - least) + 1] = name & (1 << 64) - 1
    places = np.flatnonzero(smallest.all(0))
    whole = stretch_hashes(values, least)[places] if len(places) else np.zeros(0, np.uint64)
    found = [whole & ~np.uint64(1)]
    for one, other in combinations(smallest, 2):
        new = (one != 0) & (other != 0)
        new[1:] &= (one[1:] != one[:-1]) | (other[1:] != other[:-1])
        found.append(scattered(scattered(one[new]) + other[new]) | np.uint64(1))
    return np.unique(np.concatenate(found)).view(np.int64)


def named_closely(texts: DataFrame, shared: DataFrame, least: int) -> DataFrame:
    """``name, doc_id``: the close names of each text; ``shared`` has the ``prints`` of an ``id`` that other documents have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpress = zstandard.ZstdDecompressor()
        for batch in batches:
            for doc_id, prints, text in zip(*(batch.column(k) for k in ("id", "prints", "text")), strict=True):
                names = close_names(shingles(unpress.decompress(text.as_py())), prints.values.to_numpy(), least)
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(np.full(len(names), doc_id.as_py()))], ["name", "doc_id"])

    return shared.join(packed(texts), "id").mapInArrow(run, "name long, doc_id long")


def partners(named: DataFrame) -> DataFrame:
    """``doc_id, first_doc_id``: each document with earlier ones that have a name of it."""
    groups = named.groupBy("name").agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("members"))
    met = named.join(groups.where("members > 1"), "name")
    near = met.where("name & 1 = 1").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("members") / GROUP))).repartition("name", "part")
    before = F.lag("doc_id").over(Window.partitionBy("name", "part").orderBy("doc_id"))
    links = met.select("doc_id", "first_doc_id").union(near.select("doc_id", before.alias("first_doc_id")))
    return links.where("first_doc_id < doc_id").distinct()


def packed(texts: DataFrame) -> DataFrame:
    """Texts compressed, as they are about to be shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([press.compress(t.as_py()) for t in batch.column(1)], pa.binary())], ["id", "text"])

    return texts.mapInArrow(run, "id long, text binary")


def shared_spans(own: np.ndarray, first: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Spans of ``own`` shingles that are a passage of ``first`` too.

    Runs of equal shingles grow, the longest first, by the runs beside them as
    long as both texts have them at about the same distance.
    """
    if len(own) >= least and np.array_equal(own, first):
        yield 0, len(own) + SHINGLE - 1
        return
    order = np.argsort(first, kind="stable")
    low, high = (np.searchsorted(first[order], own, side) for side in ("left", "right"))
    runs = np.flatnonzero(np.diff(np.concatenate([[False], high > low, [False]]))).reshape(-1, 2).tolist()

    def shift(run: int, near: int) -> int:
        """How much later ``first`` has a run, by its rarest shingle; the place closest to ``near`` if there are several."""
        start, end = runs[run]
        rarest = start + int((high[start:end] - low[start:end]).argmin())
        shifts = order[low[rarest]:high[rarest]] - rarest
        return int(shifts[np.abs(shifts - near).argmin()])

    free = [True] * len(runs)
    for seed in sorted(range(len(runs)), key=lambda i: runs[i][0] - runs[i][1]):
        if not free[seed]:
            continue
        (start, end), moved = runs[seed], shift(seed, 0)
        there, until, matched, members = start + moved, end + moved, end - start, [seed]
        for step in (1, -1):
            run, near = seed + step, moved
            while 0 <= run < len(runs) and free[run]:
                near = shift(run, near)
                a, b = runs[run]
                wider = min(start, a), max(end, b), min(there, a + near), max(until, b + near), matched + b - a
                if wider[4] < SIMILARITY * (wider[1] - wider[0] + wider[3] - wider[2] - wider[4]):
                    break
                start, end, there, until, matched = wider
                members.append(run)
                run += step
        for run in members:
            free[run] = False
        if end - start < least:
            continue
        here, other = np.unique(own[start:end]), np.unique(first[max(0, there):until])
        both = len(np.intersect1d(here, other, assume_unique=True))
        whole = len(members) == 1 or both >= SIMILARITY * (len(here) + len(other) - both)
        for start, end in [(start, end)] if whole else [runs[i] for i in members]:
            if end - start >= least:
                yield start, end + SHINGLE - 1


def first_holders(spans: DataFrame) -> DataFrame:
    """``spans`` without those that lie in a span of the same document that an earlier one has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in sorted_groups(batches, ["doc_id", "text_print"]):
            starts, ends = own["start_word"].to_numpy(), own["end_word"].to_numpy()
            kept: list[int] = []
            for i in range(len(starts)):
                if not ((starts[kept] <= starts[i]) & (ends[kept] >= ends[i])).any():
                    kept.append(i)
            yield from own.take(pa.array(kept)).to_batches()

    return spans.repartition("doc_id").sortWithinPartitions("doc_id", "text_print", "first_doc_id", "start_word", F.desc("end_word")).mapInArrow(run, SPAN)


def repeated_passages(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, first_doc_id, start_word, end_word`` of each passage of at least ``words`` words that an earlier document has.

    ``text_print`` tells which text the words are counted in if rows share an id.
    """
    least = words - SHINGLE + 1
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    with written(windows(texts, least)) as found:
        several = found.groupBy("print").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("print")
        orders = F.bit_or(F.expr("shiftleft(1, cast(print & 3 as int))"))
        shared = found.join(several, "print").groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("print").alias("prints"), orders.alias("orders"))
        with written(named_closely(texts, shared.where(F.bit_count("orders") >= AGREE).drop("orders"), least)) as named:
            pairs = stored(partners(named))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpress = zstandard.ZstdDecompressor()
        at, owns = None, {}
        for batch in batches:
            found = []
            for doc_id, part, text_id, text in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "part", "id", "text")), strict=True):
                text = unpress.decompress(text)
                if at != (doc_id, part):
                    at, owns = (doc_id, part), {}
                if text_id == doc_id:
                    owns[text_print(text)] = shingles(text)
                    continue
                first = shingles(text)
                found += [(doc_id, text_id, *span, name) for name, own in owns.items() for span in (shared_spans(own, first, least) if len(first) >= least else ())]
            columns = zip(*found, strict=True) if found else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "first_doc_id", "start_word", "end_word", "text_print"])

    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
    # A document's text comes first, as the largest id, then those of its partners; very many partners are dealt out to several parts.
    parts = pairs.groupBy("doc_id").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    firsts = pairs.join(parts, "doc_id").select("doc_id", F.pmod(F.xxhash64("first_doc_id"), "parts").alias("part"), F.col("first_doc_id").alias("id"))
    owns = parts.select("doc_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("doc_id").alias("id"))
    sides = firsts.union(owns).join(packed(texts), "id")
    return first_holders(sides.repartition("doc_id", "part").sortWithinPartitions("doc_id", "part", F.desc("id")).mapInArrow(compared, SPAN))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the reported passages cut out of their texts, white space around them kept."""
    columns, cuts = docs.columns, "spans"
    while cuts in map(str.lower, columns):
        cuts += "_"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text"), batch.column(cuts).to_pylist(), strict=True):
                text = text.as_py()
                data = (text or "").encode() if spans else b""
                own = text_print(data)
                spans = [span for span in spans or () if span["text_print"] == own]
                if spans:
                    bounds = np.array([m.span() for m in WORD.finditer(data)])
                    kept, at = [], 0
                    for span in sorted(spans, key=lambda s: s["start_word"]):
                        start, end = bounds[span["start_word"], 0], bounds[span["end_word"] - 1, 1]
                        kept.append(data[at:max(at, start)])
                        at = max(at, end)
                    text = b"".join([*kept, data[at:]]).decode()
                texts.append(text)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string())).select(columns)

    spans = passages.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "end_word", "text_print")).alias(cuts))
    return docs.join(spans, "doc_id", "left").select(*columns, cuts).mapInArrow(run, docs.schema)


def passages_across_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document has."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
