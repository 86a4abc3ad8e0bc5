"""Spark session defaults and the shared work folder.

Jobs never pick a machine-local folder on their own: anything they store goes
under the folder the cluster names in ``spark.checkpoint.dir`` (or an explicit
``behavio.work.dir``).  ``build_session`` is a convenience for local runs and
tests; on a cluster the session comes from the platform.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORK_DIR_CONF = "behavio.work.dir"

# Settings that matter at scale: adaptive execution re-plans joins and
# coalesces small shuffle partitions at runtime and splits skewed join
# partitions; ANSI stays on so bad casts are explicit (try_cast is used).
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "behavio",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``checkpoint_dir`` is only applied when the session does not name one yet.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SCALE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_dir_of(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


ROWS_PER_TASK = 250_000


@contextmanager
def shuffles_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs started within deal ``rows`` rows to as many tasks as they need.

    With a fixed number of shuffle partitions a task's share grows with the
    table, until it is sorted on disk.  The session's own number is the least,
    and its settings are put back at the end.
    """
    partitions = "spark.sql.shuffle.partitions"
    wanted = {
        partitions: str(max(int(spark.conf.get(partitions)), -(-rows // ROWS_PER_TASK))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_dir_of(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is configured."""
    jsc = spark.sparkContext._jsc
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    opt = jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    return None


def work_dir(spark: SparkSession) -> str:
    """Root folder for stored tables, reports and models of this library."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    base = checkpoint_dir_of(spark) or explicit
    if not base:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or "
            f"{WORK_DIR_CONF}) to a folder every executor can reach."
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return explicit.rstrip("/") if explicit else base.rstrip("/") + "/behavio"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused, never removed."""
    return f"{work_dir(spark)}/runs/{job}/{uuid.uuid4().hex}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    """Filesystem path for a ``file:`` URI or plain path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's FileSystem so any scheme works."""
    if is_local_path(path):
        return os.path.exists(local_path(path))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file rather than a folder."""
    if is_local_path(path):
        return os.path.isfile(local_path(path))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Child paths of a folder (empty when absent)."""
    if is_local_path(path):
        p = local_path(path)
        if not os.path.isdir(p):
            return []
        return [os.path.join(p, name) for name in sorted(os.listdir(p))]
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath()) for s in fs.listStatus(hpath))


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A cheap identity of an input: its files' names, sizes and times."""
    import hashlib

    h = hashlib.sha1(path.encode())
    if is_local_path(path):
        p = local_path(path)
        entries = [p] if os.path.isfile(p) else [
            os.path.join(root, f) for root, _, files in os.walk(p) for f in files
        ]
        for e in sorted(entries):
            st = os.stat(e)
            h.update(f"{e}:{st.st_size}:{int(st.st_mtime)}".encode())
    else:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        it = fs.listFiles(hpath, True)
        items = []
        while it.hasNext():
            s = it.next()
            items.append(f"{s.getPath()}:{s.getLen()}:{s.getModificationTime()}")
        for item in sorted(items):
            h.update(item.encode())
    return h.hexdigest()[:16]
