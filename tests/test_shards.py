"""Shard rewrite: exact round trip of every line, bounded files."""

import glob

import pyarrow.parquet as pq

from behavio.session import local_path
from behavio.sources.behavior_log import RAW_FIELDS, read_raw_log
from behavio.sources.shards import write_log_shards
from behavio.sources.tables import table_path
from conftest import assert_same_rows


def test_shards_hold_every_line_once_and_stay_bounded(spark, odd_dir):
    out = write_log_shards(spark, odd_dir, limit=7)
    src = read_raw_log(spark, table_path(odd_dir, "behavior_log"))
    assert_same_rows([tuple(r) for r in out.collect()], [tuple(r) for r in src.collect()])
    folder = local_path(out.inputFiles()[0]).rsplit("/", 1)[0]
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(f"{folder}/*.parquet")]
    assert sizes and max(sizes) <= 7 and sum(sizes) == src.count()
    assert out.columns == RAW_FIELDS
