"""Reading tables, cutting lineage, and splitting large groups, for every operator here."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from behavio.session import run_dir, work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a lost executor loses none of it."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint()


def tiled(rows: DataFrame, key: str, member: str, size: int, few: bool = False) -> DataFrame:
    """Spread groups over tiles of about ``size`` rows, so that no task needs a whole large group.

    A group is cut into blocks by the hash of ``member``; the tile (``first``,
    ``second``) holds two blocks, or one if both are equal, and ``block`` tells
    which one a row is from.  Any two rows of a group meet in the tile of their
    blocks.  Rows alone in their group meet nobody and are left out.  With
    ``few``, the number of groups has a bound that fits every executor, and
    their sizes are sent there instead of shuffling the rows once more.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / size)
    return (
        rows.join(F.broadcast(counts) if few else counts, key)
        .withColumn("block", F.pmod(F.xxhash64(member), blocks))
        .withColumn("met", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"first": F.least("block", "met"), "second": F.greatest("block", "met")})
        .drop("members", "met")
        .repartition(key, "first", "second")
        .sortWithinPartitions(key, "first", "second")
    )


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Each run of rows that agree in the integer columns ``keys``, as one table."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1
        for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
            now = tuple(values[:, start].tolist())
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = now
    if held:
        yield pa.Table.from_batches(held)


@contextmanager
def written(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` as a compressed table in a new shared folder, which is removed at the end."""
    session = df.sparkSession
    folder = run_dir(session, "tables")
    try:
        df.write.option("compression", "zstd").parquet(folder)
        yield session.read.parquet(folder)
    finally:
        path = session.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(session.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def with_latest(rows: DataFrame, order: list[Column], value: str) -> DataFrame:
    """Add ``latest``: the last ``value`` that is not null up to each row, in the sort order of the whole table.

    Rows are sorted by range.  What holds at the start of a range comes from the
    ranges before it, so rows that agree in all but the last sort columns may
    fill many tasks.
    """
    parts = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    place = F.when(F.col(value).isNotNull(), F.struct(*(column.alias(f"c{i}") for i, column in enumerate(order))))
    ends = parts.groupBy("part").agg(F.max_by(value, place).alias("end"))
    carried = ends.select("part", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        parts.withColumn("latest", F.last(value, ignorenulls=True).over(so_far))
        .join(carried, "part")
        .withColumn("latest", F.coalesce("latest", "carried"))
        .drop("part", "carried")
    )
