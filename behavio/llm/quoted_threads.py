"""Conversations rebuilt from messages that quote each other.

Lines of a message that begin with ``>`` quote an earlier message, with one more
mark for each level.  Consecutive lines of one level are a passage.  White space
and letter case don't count when passages are compared.  A message answers the
latest earlier message that wrote the passage it quotes at the lowest level;
deeper levels count if the first is in no known message.  Messages with their
answers form trees, and each tree is a conversation.

Ids rise in the order of sending.  Passages that very many messages wrote or
quote are matched in sort order, each with one message only.

Defined results: a null or blank text is a message without a body; a message
whose quotes match nothing starts a conversation; rows that share an id are
placed alike; a row without an id is a conversation of its own; an empty table
gives an empty result; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from behavio.llm.tables import stored, with_latest

MARKS = re.compile(r"(?:[ \t]*>)*[ \t]?")
SAID = "message_id long, level int, passage long"


def passages(text: str | None) -> Iterator[tuple[int, str]]:
    """Level and text of each run of lines that are quoted equally often; blank lines end no run."""
    lines = [(marks.count(">"), line[len(marks):]) for line in (text or "").split("\n") for marks in [MARKS.match(line)[0] if ">" in line else ""]]
    for level, run in groupby((x for x in lines if x[1].strip()), key=lambda x: x[0]):
        yield level, "\n".join(line for _, line in run)


def said(messages: DataFrame) -> DataFrame:
    """``message_id, level, passage``: the hash of every passage, level 0 being the message's own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(message_id, level, xxhash.xxh64_intdigest(" ".join(passage.lower().split())) - (1 << 63))
                     for message_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True) for level, passage in passages(text.as_py())]
            columns = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64(), pa.int32(), pa.int64()], strict=True)], ["message_id", "level", "passage"])

    return messages.where("message_id is not null").select(F.col("message_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SAID)


def answered(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id``, the message it answers, of all that answer one."""
    own = F.when(F.col("level") == 0, F.struct("passage", "message_id"))
    order = [F.col("passage"), F.col("message_id"), F.col("level") == 0]
    found = with_latest(said(messages).withColumn("own", own), order, "own")
    matched = found.where((F.col("level") > 0) & (F.col("latest.passage") == F.col("passage")))
    closest = F.max_by("latest.message_id", F.struct(-F.col("level"), "latest.message_id"))
    return matched.groupBy("message_id").agg(closest.alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """``conversation_id, depth, role, message_id, parent_id, body`` in reply order; the roles take turns by depth."""
    parents = stored(answered(messages))
    above = stored(parents.select("message_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth"), F.lit(True).alias("moved")))
    while above.where("moved").limit(1).count():
        higher = above.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        above = stored(above.join(higher, "top", "left").select(
            "message_id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = ["\n".join(passage for level, passage in passages(text.as_py()) if level == 0) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bodies, pa.string())], ["message_id", "body"])

    bodies = messages.select(F.col("message_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "message_id long, body string")
    placed = bodies.join(parents.join(above, "message_id"), "message_id", "left").withColumn("depth", F.coalesce("depth", F.lit(0)))
    role = F.when(F.col("depth") % 2 == 0, "user").otherwise("assistant")
    return placed.select(F.coalesce("top", "message_id").alias("conversation_id"), "depth", role.alias("role"), "message_id", "parent_id", "body").orderBy("conversation_id", "message_id")
