"""Phrases whose words belong together, from counts in sorted phrase automata.

The corpus is read as an acyclic automaton: its states are the beginnings of
phrases, its arcs the next words, and a state's weight is the number of
places where its words stand.

* Every shard builds the automaton of its texts from sorted word runs: one path
  for each distinct run, with its count.
* The shards' automata are united by ranges of the sorted paths.  A state's
  weight is the sum over all paths that begin with it, so one pass over a
  sorted range gives the count of every phrase.  States at the end of a range,
  which the next range may share, are added up afterwards.  A word that starts
  very many phrases fills many ranges.
* Phrases are composed with the counts of their parts in a join.

A phrase is never more frequent than its parts.  So words are counted first,
then the hashes of pairs of frequent words, and then paths of two to four words
in which all pairs are frequent.  A filter of bounded size tells what is
frequent; what passes it wrongly, or shares a hash, costs time but changes
nothing, as paths are counted by their words.

Defined results: a null or blank text has no words; a null language counts as
``und``; repeated rows count each time; a language without frequent phrases
has no rows; an empty table gives an empty result; columns other than the text
and the language are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from behavio.llm.tables import read_table, stored, written

WORDS = ["w1", "w2", "w3", "w4"]  # of the longest phrase
FILTER_BITS = 1 << 27  # at most, for the filter of frequent words or pairs
SHARD_BYTES = 4 << 20
SLOTS = np.uint64(1 << 40)  # of the hashes by which pairs are counted
MIX = np.uint64(0x9E3779B97F4A7C15)  # joins the hashes of two words

# A-Z in lower case, and a full stop for every mark that ends a piece.
CHARACTERS = bytes(46 if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))


def numbered_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and the number of the word at each place; number 0, a full stop, ends a piece."""
    text = b".".join([b"", *texts, *[b""] * len(WORDS)]).translate(CHARACTERS).replace(b".", b" . ").strip()
    found = pc.ascii_split_whitespace(pa.array([text], pa.large_binary()).cast(pa.large_string())).values.dictionary_encode()
    return found.dictionary, found.indices.to_numpy()


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """Languages and texts in them, a few megabytes at a time, so that a shard's arrays stay small."""
    found: dict[str, list[bytes]] = {}
    sizes: Counter[str] = Counter()
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
        found.setdefault(lang, []).append(text.as_py() or b"")
        sizes[lang] += len(found[lang][-1])
        if sizes[lang] > SHARD_BYTES:
            yield lang, found.pop(lang)
            del sizes[lang]
    yield from found.items()


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, phrase, words`` (always 1) and ``f``, the number of places of each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, group in by_language(batch):
                words, code = numbered_words(group)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(words) - 1), words[1:].cast(pa.string()), pa.array(np.bincount(code)[1:], pa.int64())],
                    ["lang", "phrase", "f"])

    counts = texts.mapInArrow(run, "lang string, phrase string, f long")
    return counts.groupBy("lang", "phrase", F.lit(1).alias("words")).agg(F.sum("f").alias("f"))


def hashes(lang: str, words: pa.Array) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words.to_pylist()), np.uint64, len(words))


def word_slots(frequent: DataFrame) -> DataFrame:
    """``slot`` of every frequent word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [int(hashes(lang, batch.column(1)[i:i + 1])[0] % SLOTS) for i, lang in enumerate(batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64())], ["slot"])

    return frequent.select("lang", "phrase").mapInArrow(run, "slot long")


def slot_filter(slots: DataFrame) -> np.ndarray:
    """Bits that are set for every slot given, and for few others while there are few."""
    size, needed = 1 << 10, min(64 * slots.count(), FILTER_BITS)
    while size < needed:
        size *= 2
    place = F.col("slot") % size
    bit = F.call_function("shiftleft", F.lit(1), (place % 8).cast("int"))
    found = slots.groupBy(F.shiftright(place, 3).alias("byte")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(size // 8, np.uint8)
    table[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return table


def passes(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    slots = slots % np.uint64(8 * len(table))
    return (table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def pair_slots(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``slot, f``: how many places the pairs of frequent words in each slot have together."""
    table = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, group in by_language(batch):
                words, code = numbered_words(group)
                mixed = hashes(lang, words)
                known = passes(table.value, mixed)
                known[0] = False
                good, mixed = known[code], mixed[code]
                slots = (mixed[:-1] * MIX + mixed[1:])[good[:-1] & good[1:]] % SLOTS
                found, counts = np.unique(slots.astype(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts, pa.int64())], ["slot", "n"])

    return texts.mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("f"))


def shard_paths(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Sorted paths of each shard's texts and their counts: two to four words, all pairs of which are frequent."""
    table = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, group in by_language(batch):
                words, code = numbered_words(group)
                order = np.r_[0, 1 + pc.array_sort_indices(words[1:]).to_numpy().astype(np.int64)]
                words, code = words.take(pa.array(order)), np.argsort(order)[code]
                mixed = hashes(lang, words)[code]
                good = (code[:-1] > 0) & (code[1:] > 0) & passes(table.value, (mixed[:-1] * MIX + mixed[1:]) % SLOTS)
                starts = np.flatnonzero(good)  # the last places end pieces, so no path leaves the text
                path = np.zeros((len(WORDS), len(starts)), np.int64)
                path[0], on = code[starts], np.ones(len(starts), bool)
                for i in range(1, len(WORDS)):  # one word on, if the pair it ends is frequent too
                    on &= good[starts + i - 1]
                    path[i] = np.where(on, code[starts + i], 0)
                # Two words make one number, so that two sort keys are enough.
                pairs = path[0::2] * len(words) + path[1::2]
                order = np.lexsort(pairs[::-1])
                pairs = pairs[:, order]
                first = np.flatnonzero(np.r_[True, (pairs[:, 1:] != pairs[:, :-1]).any(0)][: len(order)])
                names = pa.concat_arrays([pa.nulls(1, pa.string()), words[1:].cast(pa.string())])
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(first)), *(names.take(pa.array(column[order[first]])) for column in path),
                     pa.array(np.diff(first, append=len(order)))], ["lang", *WORDS, "n"])

    return texts.mapInArrow(run, f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long")


def united(paths: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, words`` and ``f`` of every phrase of two to four words with at least ``least`` places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            weights = batch["n"].to_numpy()
            new = np.zeros(len(weights), bool)
            new[0] = True
            for length, column in enumerate(["lang", *WORDS]):
                codes = pc.fill_null(batch[column].dictionary_encode().indices, -1).to_numpy()
                new[1:] |= codes[1:] != codes[:-1]
                if length < 2:
                    continue
                states = np.flatnonzero(new)
                sums = np.add.reduceat(weights, states)
                kept = sums >= least
                kept[[0, -1]] = True  # other batches may hold more of their paths
                kept &= codes[states] >= 0
                rows = batch.take(pa.array(states[kept]))
                phrase = pc.binary_join_element_wise(*(rows[w] for w in WORDS[:length]), " ")
                yield pa.RecordBatch.from_arrays(
                    [rows["lang"], phrase, pa.repeat(pa.scalar(length, pa.int32()), len(rows)), pa.array(sums[kept])], ["lang", "phrase", "words", "f"])

    ranges = paths.repartitionByRange("lang", *WORDS).sortWithinPartitions("lang", *WORDS)
    parts = ranges.mapInArrow(run, "lang string, phrase string, words int, f long")
    return parts.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much their words keep together.

    A phrase of two to four words with ``a >= least`` places is cut in two where
    that lowers ``score``, the share 2a / (l + r) of its parts' places in
    millionths.  Phrases that a longer one holds in ``covered`` percent of
    their places or more are left out.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary"))
    # Only frequent words are kept by name; a language's rare ones are one row without a phrase.
    words = stored(word_counts(texts).groupBy("lang", F.when(F.col("f") >= least, F.col("phrase")).alias("phrase"), "words").agg(F.sum("f").alias("f")))
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = words.where("phrase is not null")
    pairs = stored(pair_slots(texts, slot_filter(word_slots(frequent))).where(F.col("f") >= least).select("slot"))
    with written(shard_paths(texts, slot_filter(pairs))) as paths:
        phrases = stored(united(paths, least))
    parts = frequent.unionByName(phrases)

    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = phrases.select("lang", "phrase", "words", F.col("f").alias("a"), cut.alias("k"))
    cuts = cuts.withColumns({"left": part(1, F.col("k")), "right": part(F.col("k") + 1, F.col("words") - F.col("k"))})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    share = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(20, 0)) div cast(l + r as decimal(20, 0))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(share.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("""explode(flatten(transform(sequence(2, words - 1), size ->
        transform(sequence(1, words - size + 1), start -> array_join(slice(split(phrase, ' '), start, size), ' ')))))""")
    longer = phrases.where("words > 2").select("lang", inner.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases that belong together in the documents of each language."""
    return collocations(read_table(spark, data_dir, "documents"))
