"""Rewriting the raw log as bounded shard files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from behavio.session import run_dir
from behavio.sources.behavior_log import RAW_FIELDS, read_raw_log
from behavio.sources.store import write_shards
from behavio.sources.tables import table_path

# Most lines one shard file may hold.
SHARD_LINES = 50_000_000


def write_log_shards(spark: SparkSession, data_dir: str, limit: int = SHARD_LINES) -> DataFrame:
    """Rewrite the raw log, bad and repeated lines included, as Parquet files
    of at most ``limit`` lines; returns the lines read back from the shards.

    Parquet keeps every field as the same text (null stays null, tabs and
    quotes need no escaping), so the shards hold exactly the input lines.
    """
    raw = read_raw_log(spark, table_path(data_dir, "behavior_log"))
    out = write_shards(raw, f"{run_dir(spark, 'log_shards')}/shards", limit)
    return spark.read.parquet(out).select(*RAW_FIELDS)
