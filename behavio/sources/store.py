"""Stored tables and file sinks.

``materialize`` computes a table once and reuses it on later runs.  Every
attempt writes into its own fresh folder; an attempt counts only when all of
its parts carry Hadoop's ``_SUCCESS`` marker, which the output committer
writes after the job commits.  Stopped attempts are simply never read again,
so nothing written by another run is ever removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from behavio.session import list_dir, path_exists, shuffles_for, work_dir

# Within one application a stored copy, once found or written, stays the
# answer for its name and fingerprint; remembering it saves the folder
# listing and the Parquet footer job of every later read.
_RESOLVED: dict[tuple[str, str], dict[str, str]] = {}

# Part of every stored copy's folder name: bump it when a stored table's
# definition changes so copies made by older code are not reused.
STORE_VERSION = "v6"
_READS: dict[tuple[str, str], DataFrame] = {}


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The stored Parquet table at ``path``, read once per application."""
    key = (spark.sparkContext.applicationId, path)
    if key not in _READS:
        _READS[key] = spark.read.parquet(path)
    return _READS[key]


def complete_attempt(spark: SparkSession, root: str, parts: list[str]) -> str | None:
    """The first attempt folder under ``root`` whose parts all finished."""
    for attempt in list_dir(spark, root):
        if not attempt.rstrip("/").split("/")[-1].startswith("attempt-"):
            continue
        if all(path_exists(spark, f"{attempt}/{p}/_SUCCESS") for p in parts):
            return attempt
    return None


def materialize_paths(
    spark: SparkSession,
    name: str,
    fingerprint: str,
    build: Callable[[], dict[str, DataFrame]],
    parts: list[str],
    root: str | None = None,
    source: str | None = None,
) -> dict[str, str]:
    """Folder of each part of the complete stored copy of ``name``, building
    and storing it first when no complete copy exists.

    ``build`` returns one DataFrame per part; parts are written in the order
    given, so the last part's marker closes the attempt.  With the Parquet
    table ``source`` given, shuffles are dealt to tasks by its number of rows.
    """
    base = root or f"{work_dir(spark)}/store"
    folder = f"{base}/{name}/{STORE_VERSION}-{fingerprint}"
    key = (spark.sparkContext.applicationId, folder)
    if key in _RESOLVED and set(parts) <= set(_RESOLVED[key]):
        return {p: _RESOLVED[key][p] for p in parts}
    done = complete_attempt(spark, folder, parts)
    if done is None:
        attempt = f"{folder}/attempt-{uuid.uuid4().hex}"
        with shuffles_for(spark, spark.read.parquet(source).count()) if source else nullcontext():
            frames = build()
            for p in parts:
                frames[p].write.mode("errorifexists").parquet(f"{attempt}/{p}", compression="zstd")
        done = attempt
    _RESOLVED[key] = {p: f"{done}/{p}" for p in parts}
    return dict(_RESOLVED[key])


def materialize(
    spark: SparkSession,
    name: str,
    fingerprint: str,
    build: Callable[[], dict[str, DataFrame]],
    parts: list[str],
    root: str | None = None,
    source: str | None = None,
) -> dict[str, DataFrame]:
    """Load the complete stored copy of ``name`` or build and store it."""
    paths = materialize_paths(spark, name, fingerprint, build, parts, root, source)
    return {p: read_stored(spark, path) for p, path in paths.items()}


def write_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Write a table as CSV with a header (no index column)."""
    df.write.mode("errorifexists").option("header", str(header).lower()).csv(path)
    return path


def format_scores(df: DataFrame, id_col: str, score_col: str, digits: int = 4,
                  out_col: str | None = None, complement: bool = False) -> DataFrame:
    """``(id, score)`` with the score as fixed-point text of ``digits`` decimals."""
    s = F.col(score_col)
    if complement:
        s = F.lit(1.0) - s
    return df.select(
        F.col(id_col),
        F.format_string(f"%.{digits}f", s).alias(out_col or score_col),
    )


def write_predictions(df: DataFrame, path: str, id_col: str, score_col: str,
                      digits: int = 4, header: bool = False,
                      complement: bool = False) -> str:
    """Submission-style file: id and score at fixed precision, no header."""
    out = format_scores(df, id_col, score_col, digits, complement=complement)
    out.write.mode("errorifexists").option("header", str(header).lower()).csv(path)
    return path


def write_shards(df: DataFrame, path: str, max_rows: int, fmt: str = "parquet",
                 sep: str = "\t") -> str:
    """Rewrite ``df`` as files of at most ``max_rows`` rows each.

    Spark's writer rolls to a new file when a task reaches ``maxRecordsPerFile``,
    so every task writes in parallel and no row is lost or added.
    """
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", max_rows)
    if fmt == "parquet":
        writer.parquet(path)
    else:
        writer.option("sep", sep).option("header", "false").option(
            "nullValue", ""
        ).option("quote", "\u0000").csv(path)
    return path
