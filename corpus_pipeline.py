"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last returns the packed sequences.  Between stages
the documents are written as Parquet, so a lost executor costs no earlier
stage.  Each run writes to a folder of its own and begins with the first stage.

Defined results: repeated rows count once; of near copies the smallest id
stays; texts that are null or have no letters are in no language and go; an
empty table gives no sequences; extra columns change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from behavio.llm import language, mixing, packing, passages, simhash
from behavio.llm.tables import read_table
from behavio.session import run_dir


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language."""
    found = language.identify(docs, F.col("lang"), F.col("source"))
    rejected = found.groupBy("doc_id").agg(F.bool_or("accepted").alias("accepted")).where("not accepted")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, and one of repeated rows."""
    repeats = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; the documents stay."""
    cut = passages.without_passages(docs, passages.repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that sources come near their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the tokens of all documents out in sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is kept in a folder of this run."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
