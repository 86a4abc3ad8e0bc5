"""Stored tables: built once, reused, and a stopped attempt is never read."""

import os

from behavio import session
from behavio.session import work_dir
from behavio.sources import store


def test_materialize_builds_once_and_skips_incomplete_attempts(spark):
    calls = []

    def build():
        calls.append(1)
        return {"t": spark.range(5).toDF("x")}

    base = f"{work_dir(spark)}/store-test-{os.getpid()}"
    # A stopped attempt: folder present, no commit marker.
    os.makedirs(f"{base}/demo/{store.STORE_VERSION}-fp/attempt-0000/t")
    paths = store.materialize_paths(spark, "demo", "fp", build, ["t"], root=base)
    assert not paths["t"].endswith("attempt-0000/t")
    assert sorted(r.x for r in spark.read.parquet(paths["t"]).collect()) == [0, 1, 2, 3, 4]
    store._RESOLVED.clear()  # as a new application would start
    again = store.materialize_paths(spark, "demo", "fp", build, ["t"], root=base)
    assert again == paths and len(calls) == 1


def test_tasks_of_a_stored_table_follow_the_rows_of_its_source(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    spark.range(1_000).write.parquet(f"{tmp_path}/source")
    name, used = "spark.sql.shuffle.partitions", []

    def build():
        used.append(spark.conf.get(name))
        return {"t": spark.read.parquet(f"{tmp_path}/source")}

    before = spark.conf.get(name)
    store.materialize_paths(spark, "sized", "fp", build, ["t"], root=f"{tmp_path}/store", source=f"{tmp_path}/source")
    assert used == ["10"] and spark.conf.get(name) == before
    with session.shuffles_for(spark, 1):
        assert spark.conf.get(name) == before  # a small table keeps the session's number
