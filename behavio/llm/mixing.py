"""Mixing sources to target weights by weighted fair queueing.

All words of the corpus are shared among the sources by weight.  No source
gives more than ``most`` times its own words; what it can't give goes to the
others, again by weight.  Each source queues its documents in shuffled order,
as often as needed.  A document's virtual time is the words its source has
served when half of it is out, divided by the source's target.  The mix is the
queue of all sources in order of virtual time, cut at the total budget, so each
source ends within a document of its target.

Running totals come from sums over hash ranges, so a source that holds most
of the corpus is spread over tasks like any other.

Defined results: a null text has no words; null is a source of its own, the
last; rows that agree in source and id are queued together and taken equally
often; a source without words has target zero and gives nothing; an empty table
gives an empty result; other columns of any name are kept as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from behavio.llm.tables import read_table, stored

WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"
#: Hash ranges of a source, as a power of two, and ranges of virtual time up to 1.
RANGE_BITS, STEPS = 10, 4096


def targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with ``source``, ``pool`` (unique) and ``source_size``.

    In order of ``source_size / weight``, sources give all they can until the
    level that the rest can hold is highest.  The table has a row for each
    source, so it is ordered as a whole.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), "rank")
    everyone = Window.partitionBy()
    given = F.coalesce(F.sum("source_size").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (
        ranked.withColumn("weight", weight)
        .withColumn("level", (F.sum("source_size").over(everyone) - given) / open_weight)
        .withColumn("target", F.least(F.col("source_size") * F.lit(float(most)), F.max("level").over(everyone) * F.col("weight")))
        .select("pool", "source_size", "target")
    )


def queued(docs: DataFrame, seed: int) -> DataFrame:
    """Add each row's number of words, its pool (the source, null included) and its place in the pool's shuffled order."""
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "pool": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
        "place": F.xxhash64(F.lit(seed), F.col("doc_id")),
    })


def times_taken(docs: DataFrame, weights: Sequence[int], most: int, seed: int) -> DataFrame:
    """``pool``, ``place``, ``source_size``, ``target`` and the virtual ``times`` at which the mix takes the rows there."""
    rows = queued(docs.select("doc_id", "source", "text"), seed).groupBy("source", "pool", "place").agg(F.sum("size").alias("words"))
    rows = stored(rows.withColumn("part", F.shiftright("place", 64 - RANGE_BITS)))
    parts = rows.groupBy("source", "pool", "part").agg(F.sum("words").alias("part_words"))
    earlier = Window.partitionBy("pool").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.withColumn("before_part", F.coalesce(F.sum("part_words").over(earlier), F.lit(0))))
    sources = targets(parts.groupBy("source", "pool").agg(F.sum("part_words").alias("source_size")), weights, most)

    served = F.sum("words").over(Window.partitionBy("pool", "part").orderBy("place")) - F.col("words") / 2 + F.col("before_part")
    time = lambda turn: (F.col("source_size") * turn + F.col("served")) / F.col("target")
    queue = stored(
        rows.drop("source").join(parts.select("pool", "part", "before_part"), ["pool", "part"])
        .withColumn("served", served)
        .join(sources, "pool")
        .withColumn("times", F.when(F.col("target") > 0, F.array(*(time(turn) for turn in range(most)))).otherwise(F.array().cast("array<double>")))
        .select("pool", "place", "words", "source_size", "target", "times")
    )
    return queue.withColumn("times", F.filter("times", within_budget(queue))).drop("words")


def within_budget(queue: DataFrame):
    """A test of virtual times: whether the queue of all sources is within the total budget by then.

    The words in each step of virtual time are summed first, so only the step
    in which the budget ends is ordered row by row.
    """
    turns = queue.select("pool", "place", "words", F.explode("times").alias("time"))
    turns = turns.withColumn("step", F.floor(F.least("time", F.lit(2.0)) * STEPS))
    budget = queue.agg(F.sum("words")).first()[0] or 0
    total = F.sum("words").over(Window.orderBy("step"))
    steps = turns.groupBy("step").agg(F.sum("words").alias("words")).withColumn("total", total)
    last = steps.where(F.col("total") > budget).orderBy("step").first()
    if last is None:
        return lambda time: F.lit(True)
    total = F.sum("words").over(Window.orderBy("time", "pool", "place")) + (last.total - last.words)
    end = turns.where(F.col("step") == last.step).withColumn("total", total).where(F.col("total") > budget).orderBy("total", "time", "pool", "place").first()
    first_out = F.struct(F.lit(end.time).alias("time"), F.lit(end.pool).alias("pool"), F.lit(end.place).alias("place"))

    def test(time: Column) -> Column:
        return F.struct(time.alias("time"), F.col("pool"), F.col("place")) < first_out

    return test


def mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = 3, seed: int = 7) -> DataFrame:
    """The rows of the mix in its order, repeated as often as they are taken."""
    taken = stored(times_taken(docs, weights, most, seed))
    rows = queued(docs.select("doc_id", "source", "text", F.struct("*").alias("row")), seed)
    rows = rows.join(taken.select("pool", "place", "times"), ["pool", "place"])
    return rows.select("row", "pool", "place", F.explode("times").alias("time")).orderBy("time", "pool", "place").select("row.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its size, its source's size and target, and the words that the mix takes from it."""
    docs, seed = read_table(spark, data_dir, "documents"), 7
    taken = stored(times_taken(docs, WEIGHTS, 3, seed))
    sizes = stored(queued(docs.select("doc_id", "source", "text"), seed).select("doc_id", "size", "pool", "place"))
    return sizes.join(taken, ["pool", "place"]).select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("times")).alias("taken"))
