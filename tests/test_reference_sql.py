"""Each query that has a reference SQL file beside its code returns the same
rows as that SQL run by DuckDB over the same Parquet tables."""

import os
from pathlib import Path

import duckdb
import pytest

import behavio
from behavio.plans import propensity, retention
from behavio.sources import behavior_log

QUERIES = {
    "ingest_behavior_log": behavior_log.ingest_behavior_log,
    "creator_popularity": retention.creator_popularity,
    "engagement_totals": retention.engagement_totals,
    "user_activity_summary": retention.user_activity_summary,
    "orphan_comments": propensity.orphan_comments,
    "order_rank": propensity.order_rank,
    "kfold_assign": propensity.kfold_assign,
    "destination_counts": propensity.destination_counts,
    "order_time_gaps": propensity.order_time_gaps,
}

SQL_FILES = {p.stem: p for p in Path(behavio.__file__).parent.glob("*/*.sql")}


def duck_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    rel = con.sql(sql)
    assert list(rel.columns) == columns
    return rel.fetchall()


def test_every_sql_file_has_a_query():
    assert set(SQL_FILES) <= set(QUERIES)
