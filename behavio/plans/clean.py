"""Cleaning of the impression log into the table every retention feature reads.

Steps: drop the constant territory field, turn a missing ``show`` into 0,
derive UTC times and calendar parts from the epoch values, replace six
categories by dictionary codes (missing gets its own code), and repair each
user's gender to the most frequent code over all of the user's rows.

The dictionary and the cleaned log are stored once per input and reused by
every later query and run (see ``behavio.sources.store.materialize``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from behavio.functions import columns as C
from behavio.operators.encode import apply_dictionary, constant_columns, fit_dictionary
from behavio.session import input_fingerprint
from behavio.sources.behavior_log import RAW_FIELDS, USUAL_GENDER, ingest_stored, with_usual_gender
from behavio.sources.store import materialize, materialize_paths, read_stored
from behavio.sources.tables import table_path

# The six categorical fields replaced by codes.
ENCODED = ["gender", "age", "education", "installation_channel", "classification", "recommended_type"]

LAST_SECOND = 253_402_300_799  # of the year 9999; upload times beyond it are no dates and become null

CLEAN_COLUMNS = [
    "uid", "gender", "age", "education", "whether_to_keep", "installation_channel", "vid",
    "classification", "tag", "creator", "upload_ts", "video_duration", "show", "click",
    "recommended_type", "video_playback_time", "behavior_ts", "behavior_ms", "comment", "like",
    "forward", "action_day", "action_hour", "action_minute", "action_week", "upload_day",
]


def clean_log(typed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The cleaned, encoded log of a typed log, one row per input row."""
    if not set(USUAL_GENDER) <= set(typed.columns):
        typed = with_usual_gender(typed)
    base = typed.drop("territory_code").withColumn("show", F.coalesce(F.col("show"), F.lit(0)))
    by_text, by_number = USUAL_GENDER
    # Codes follow one of the two orders, in which the first value has the smallest code.
    codes = dictionary.unionByName(dictionary.where("column_name = 'gender'").withColumn("column_name", F.lit(by_number)))
    coded = apply_dictionary(base.withColumn("gender", F.col(by_text)), codes, [*ENCODED, by_number])
    coded = coded.withColumn("gender", F.least("gender", by_number)).drop(*USUAL_GENDER)
    secs = F.floor(F.col("timestamp_of_behavior") / 1000)
    uploaded = F.when(F.abs("upload_time") <= LAST_SECOND, F.col("upload_time"))
    return coded.select(
        *[c for c in coded.columns if c not in ("upload_time", "timestamp_of_behavior")],
        F.timestamp_seconds(uploaded).alias("upload_ts"),
        F.timestamp_seconds(secs).alias("behavior_ts"),
        F.col("timestamp_of_behavior").alias("behavior_ms"),
        C.utc_day(secs).alias("action_day"),
        C.utc_hour(secs).alias("action_hour"),
        C.utc_minute(secs).alias("action_minute"),
        C.utc_weekday(secs).alias("action_week"),
        C.utc_day(uploaded).alias("upload_day"),
    ).select(*CLEAN_COLUMNS)


def stored_dictionary(spark: SparkSession, log_path: str) -> DataFrame:
    """Category dictionary of the log at ``log_path``, fitted once and stored."""
    typed = ingest_stored(spark, log_path)["typed"]
    fp = input_fingerprint(spark, log_path)
    return materialize(
        spark, "category_dictionary", fp,
        lambda: {"dictionary": fit_dictionary(typed, ENCODED)}, ["dictionary"], source=log_path,
    )["dictionary"]


def stored_clean_log_path(spark: SparkSession, log_path: str) -> str:
    """Folder of the stored cleaned log of the log at ``log_path``; built once,
    reused afterwards.

    A copy counts only when its write committed; a copy left by a stopped
    run is ignored and a new one is built next to it.
    """
    typed = ingest_stored(spark, log_path)["typed"]
    dictionary = stored_dictionary(spark, log_path)
    fp = input_fingerprint(spark, log_path)
    return materialize_paths(
        spark, "clean_log", fp, lambda: {"log": clean_log(typed, dictionary)}, ["log"], source=log_path,
    )["log"]


def stored_clean_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Cleaned log of the log at ``log_path`` (see ``stored_clean_log_path``)."""
    return read_stored(spark, stored_clean_log_path(spark, log_path))


def clean_behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, encoded impression log of a data folder."""
    return stored_clean_log(spark, table_path(data_dir, "behavior_log"))


def cached_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned log, served from the complete stored copy when one exists."""
    return stored_clean_log(spark, table_path(data_dir, "behavior_log"))


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of every raw value of the six encoded categories."""
    return stored_dictionary(spark, table_path(data_dir, "behavior_log")).select(
        "column_name", "raw_value", "code"
    )


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log columns that hold a single value (null counting as one) in every row."""
    typed = ingest_stored(spark, table_path(data_dir, "behavior_log"))["typed"]
    return constant_columns(typed.select(*RAW_FIELDS)).orderBy("pos").select("column_name")
