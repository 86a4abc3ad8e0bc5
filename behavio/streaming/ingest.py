"""Structured Streaming versions of log ingest and running per-key totals.

Every stream keeps its progress in a checkpoint folder under the library's
work folder, so a stopped run picks up where it left off and a finished one
adds nothing when started again.

- Ingest validates and types each micro-batch with the same column
  expressions as the batch ingest, appends bad lines to a quarantine sink and
  drops exact repeats of lines that this or an earlier batch has stored.
- Running totals are streaming aggregations in update mode: each micro-batch
  writes the new totals of the keys it changed, tagged with its batch id, and
  the current table is the latest row of every key.  Only changed keys are
  written, never the whole table.
"""

from __future__ import annotations

import uuid
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from behavio.functions import columns as C
from behavio.plans.clean import stored_clean_log_path
from behavio.plans.retention import BEHAVIOURS, engagement_total_columns
from behavio.session import input_fingerprint, is_file, list_dir, path_exists, work_dir
from behavio.sources.behavior_log import RAW_FIELDS, RAW_SCHEMA, TYPED_SCHEMA, failure_reason, typed_field
from behavio.sources.tables import table_path

FILES_PER_TRIGGER = 100
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_root(spark: SparkSession, name: str, source: str) -> str:
    """Folder of one stream over one source.

    A folder is known by its path, so files that it receives later continue the
    stream; a single file is known by its content.
    """
    known_by = input_fingerprint(spark, source) if is_file(spark, source) else sha1(source.encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/streams/{name}/{known_by}"


def _use_rocksdb(spark: SparkSession) -> None:
    # Large keyed state lives on local disk of the executors, not on the heap.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------


def ingest_stream(raw: DataFrame, root: str) -> None:
    """Run the streaming ingest of ``raw`` (a streaming DataFrame of the 21
    text fields) into ``root``/typed and ``root``/quarantine.

    A line is compared with what earlier batches stored for its day, so a
    repeat is recognised however late it comes, and no line is ever too late.
    """
    validated = raw.select(*RAW_FIELDS, failure_reason().alias("reason"))
    bad = validated.filter(F.col("reason").isNotNull())
    typed = (
        validated.filter(F.col("reason").isNull())
        .select(*[typed_field(f) for f in RAW_FIELDS])
        .withColumn("_day", F.floor(F.col("timestamp_of_behavior") / 86_400_000))
    )
    target = f"{root}/typed"

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.repartition("uid").distinct()
        earlier = complete_batches(spark, target, before=batch_id)
        if earlier:
            days = [r["_day"] for r in batch.select("_day").distinct().collect()]
            new = new.subtract(spark.read.parquet(*earlier).filter(F.col("_day").isin(days)).select(*new.columns))
        new.write.parquet(f"{target}/batch-{batch_id:012d}/attempt-{uuid.uuid4().hex}")

    _run(bad.writeStream.format("parquet").option("path", f"{root}/quarantine"),
         f"{root}/_checkpoints/quarantine")
    _run(typed.writeStream.foreachBatch(store), f"{root}/_checkpoints/typed")


def ingested(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows that the ingest has stored so far."""
    paths = complete_batches(spark, f"{root}/typed")
    return spark.read.parquet(*paths).select(*RAW_FIELDS) if paths else spark.createDataFrame([], TYPED_SCHEMA)


def raw_log_stream(spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The stored raw log read as a stream, file by file in stored order."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    if is_file(spark, path):
        # A single stored file: stream its folder, admitting only that file.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_ingest_behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed log produced by the streaming ingest (read back from its sink)."""
    _use_rocksdb(spark)
    source = table_path(data_dir, "behavior_log")
    root = stream_root(spark, "ingest", source)
    ingest_stream(raw_log_stream(spark, source), root)
    return ingested(spark, root)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad lines found by the streaming ingest, with their failing field."""
    root = stream_root(spark, "ingest", table_path(data_dir, "behavior_log"))
    return spark.read.parquet(f"{root}/quarantine")


# ---------------------------------------------------------------------------
# Running totals
# ---------------------------------------------------------------------------


def write_updates(updates: DataFrame, root: str, name: str) -> None:
    """Run an update-mode aggregation, storing each batch's changed rows."""
    target = f"{root}/{name}"

    def store(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes a fresh attempt; readers take one complete
        # attempt per batch, so replays never double-count.
        batch.withColumn("_batch", F.lit(batch_id)).write.parquet(
            f"{target}/batch-{batch_id:012d}/attempt-{uuid.uuid4().hex}"
        )

    _run(updates.writeStream.outputMode("update").foreachBatch(store), f"{root}/_checkpoints/{name}")


def complete_batches(spark: SparkSession, folder: str, before: int | None = None) -> list[str]:
    """One committed attempt folder per batch under ``folder``, of all batches or those before one."""
    out = []
    for batch in list_dir(spark, folder):
        if before is not None and int(batch.rsplit("-", 1)[1]) >= before:
            continue
        for attempt in list_dir(spark, batch):
            if path_exists(spark, f"{attempt}/_SUCCESS"):
                out.append(attempt)
                break
    return out


def latest_values(spark: SparkSession, root: str, name: str, key: str, schema: str) -> DataFrame:
    """Current value of every key: its row from the latest batch."""
    paths = complete_batches(spark, f"{root}/{name}")
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(*paths)
    values = [c for c in rows.columns if c not in (key, "_batch")]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return latest.select(key, "_v.*")


def clean_log_stream(spark: SparkSession, data_dir: str,
                     files_per_trigger: int = FILES_PER_TRIGGER) -> tuple[DataFrame, str]:
    """The stored cleaned log read as a stream, and its folder."""
    path = stored_clean_log_path(spark, table_path(data_dir, "behavior_log"))
    schema = spark.read.parquet(path).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)
    return stream, path


def stream_video_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video: rows, distinct viewers, played rows and latest behaviour time,
    kept current by two streaming aggregations (the viewer count runs over
    deduplicated video-viewer pairs)."""
    _use_rocksdb(spark)
    log, path = clean_log_stream(spark, data_dir)
    root = stream_root(spark, "video_popularity", path)
    counts = log.groupBy("vid").agg(
        F.count(F.lit(1)).alias("play_count"),
        F.count_if(C.played()).cast("long").alias("played_count"),
        F.max("behavior_ts").alias("last_seen"),
    )
    viewers = log.select("vid", "uid").dropDuplicates().groupBy("vid").agg(
        F.count(F.lit(1)).alias("viewer_count")
    )
    write_updates(counts, root, "counts")
    write_updates(viewers, root, "viewers")
    c = latest_values(spark, root, "counts", "vid",
                      "vid string, play_count bigint, played_count bigint, last_seen timestamp")
    v = latest_values(spark, root, "viewers", "vid", "vid string, viewer_count bigint")
    viewers = v.select(F.col("vid").alias("_vid"), "viewer_count")
    joined = c.join(viewers, F.col("vid").eqNullSafe(F.col("_vid")), "left")
    return joined.select("vid", "play_count", "viewer_count", "played_count", "last_seen")


def stream_engagement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user behaviour sums kept current by a streaming aggregation; the
    combined sums follow the batch table's rules (null when a part is null)."""
    _use_rocksdb(spark)
    log, path = clean_log_stream(spark, data_dir)
    root = stream_root(spark, "engagement_totals", path)
    sums = log.groupBy("uid").agg(*[F.sum(b).cast("long").alias(f"{b}_sum") for b in BEHAVIOURS])
    write_updates(sums, root, "sums")
    schema = "uid string, " + ", ".join(f"{b}_sum bigint" for b in BEHAVIOURS)
    return latest_values(spark, root, "sums", "uid", schema).select("uid", *engagement_total_columns())
