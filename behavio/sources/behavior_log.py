"""The short-video impression log: raw schema, validation and typing.

The log arrives as 21 tab-separated text fields per impression with ``-`` for
a missing value.  Ingest validates every line with column expressions only,
sends bad lines to a quarantine table with the first failing field, types the
good ones and keeps one row per distinct valid line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from behavio.session import input_fingerprint, run_dir
from behavio.sources.store import materialize
from behavio.sources.tables import table_path

# The 21 fields of a log line, in file order.
RAW_FIELDS = [
    "uid", "gender", "age", "education", "territory_code", "whether_to_keep",
    "installation_channel", "vid", "classification", "tag", "creator",
    "upload_time", "video_duration", "show", "click", "recommended_type",
    "video_playback_time", "timestamp_of_behavior", "comment", "like", "forward",
]

RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RAW_FIELDS])

MISSING = "-"

# Fields that describe the user and should agree on all of a user's lines.
USER_ATTRIBUTES = ["gender", "age", "education", "whether_to_keep", "installation_channel"]

# Columns of the stored typed log beside its fields, see ``with_usual_gender``.
USUAL_GENDER = ["_gender_by_text", "_gender_by_number"]

# Typed form of each numeric field; every other field stays text.
NUMERIC_TYPES = {
    "whether_to_keep": "int",
    "upload_time": "bigint",
    "video_duration": "int",
    "show": "int",
    "click": "int",
    "video_playback_time": "double",
    "timestamp_of_behavior": "bigint",
    "comment": "int",
    "like": "int",
    "forward": "int",
}

FLAG_FIELDS = ["whether_to_keep", "show", "click", "comment", "like", "forward"]

FLAGS = ["0", "1", MISSING]

# Validation patterns (full match) per checked field but flags; ``\z`` rather than
# ``$`` so a trailing line break never passes.
PATTERNS = {
    "digits_or_missing": r"^([0-9]+|-)\z",
    "decimal_or_missing": r"^([0-9]+(\.[0-9]+)?|NaN|-)\z",
    "epoch_millis": r"^[0-9]{13}\z",
}

CHECKS = {
    "whether_to_keep": "flag",
    "upload_time": "digits_or_missing",
    "video_duration": "digits_or_missing",
    "show": "flag",
    "click": "flag",
    "video_playback_time": "decimal_or_missing",
    "timestamp_of_behavior": "epoch_millis",
    "comment": "flag",
    "like": "flag",
    "forward": "flag",
}

_SPARK_TYPES = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType()}

TYPED_SCHEMA = T.StructType(
    [
        T.StructField(f, _SPARK_TYPES[NUMERIC_TYPES[f]] if f in NUMERIC_TYPES else T.StringType(), True)
        for f in RAW_FIELDS
    ]
)


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """The log of a Parquet table as 21 text fields."""
    return spark.read.parquet(path).select(*[F.col(f).cast("string").alias(f) for f in RAW_FIELDS])


def read_text_log(spark: SparkSession, path: str) -> DataFrame:
    """Lines of headerless tab-separated text as 21 fields and ``reason``.

    Only a line feed ends a line, and every character between two tabs
    belongs to the field; an empty field is null.  ``reason`` is
    ``field_count`` for a line without exactly 21 fields, which are then null
    but for the first, holding the whole line.
    """
    line = F.col("value")
    # Exploded, as a filter on the fields would otherwise split the line anew for each of them.
    parts = spark.read.option("lineSep", "\n").text(path).select(line, F.explode(F.array(F.split(line, "\t", -1))).alias("parts"))
    whole = F.size("parts") == len(RAW_FIELDS)
    fields = [F.when(whole, F.nullif(F.get("parts", F.lit(i)), F.lit(""))).alias(f) for i, f in enumerate(RAW_FIELDS)]
    fields[0] = F.when(whole, F.nullif(F.get("parts", F.lit(0)), F.lit(""))).otherwise(line).alias(RAW_FIELDS[0])
    return parts.select(*fields, F.when(~whole, "field_count").alias("reason"))


def import_text_log(spark: SparkSession, path: str) -> DataFrame:
    """Load delivered text files: quarantined lines with their reason and the
    typed log, one row per distinct row, are written to a folder of this run."""
    lines = read_text_log(spark, path)
    lines = lines.withColumn("reason", F.coalesce("reason", failure_reason()))
    out = run_dir(spark, "text_log")
    quarantine(lines).write.parquet(f"{out}/quarantine")
    type_valid(lines).write.parquet(f"{out}/typed")
    return spark.read.parquet(f"{out}/typed")


def quality_report(raw: DataFrame) -> DataFrame:
    """Per field of the raw log: lines without a value, distinct values, lines
    rejected for it and, for user attributes, users with contradictory values.

    ``-`` in ``show`` means not shown and is a value.
    """
    def value(name: str) -> Column:
        missing = {"show": [""], "video_playback_time": ["", MISSING, "NaN"]}.get(name, ["", MISSING])
        return F.when(~F.col(name).isin(missing), F.col(name)).alias(name)

    values = raw.select(*map(value, RAW_FIELDS))
    counts = values.unpivot([], RAW_FIELDS, "field", "value").groupBy("field", "value").count()
    fields = counts.groupBy("field").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).alias("missing_count"),
        F.sum("count").alias("lines"),
        F.count("value").alias("distinct_values"),
    )
    rejected = validate(raw).where("reason is not null").groupBy(F.col("reason").alias("field")).agg(F.count("*").alias("rejected_count"))
    differ = values.where("uid is not null").groupBy("uid").agg(*[(F.min(a) != F.max(a)).alias(a) for a in USER_ATTRIBUTES])
    conflicts = differ.agg(*[F.count_if(a).alias(a) for a in USER_ATTRIBUTES]).unpivot([], USER_ATTRIBUTES, "field", "conflicting_users")
    return fields.join(rejected, "field", "left").join(conflicts, "field", "left").select(
        "field", "missing_count", (F.col("missing_count") / F.col("lines")).alias("missing_share"), "distinct_values",
        F.coalesce("rejected_count", F.lit(0)).alias("rejected_count"), "conflicting_users",
    )


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, rejected and contradictory values of the log as delivered."""
    return quality_report(read_raw_log(spark, table_path(data_dir, "behavior_log")))


def field_ok(name: str) -> Column:
    """Whether one field of a line is valid (never null)."""
    c = F.col(name)
    if name == "uid":
        return F.coalesce(c.isNotNull() & (F.length(c) > 0), F.lit(False))
    if CHECKS[name] == "flag":
        return F.coalesce(c.isin(*FLAGS), F.lit(False))
    return F.coalesce(c.rlike(PATTERNS[CHECKS[name]]), F.lit(False))


def failure_reason() -> Column:
    """Name of the first failing field in file order, null for a valid line."""
    checked = [f for f in RAW_FIELDS if f == "uid" or f in CHECKS]
    return F.coalesce(*[F.when(~field_ok(f), F.lit(f)) for f in checked])


def typed_field(name: str) -> Column:
    """Typed value of a valid field: ``-`` (and ``NaN``) become null."""
    c = F.col(name)
    if name not in NUMERIC_TYPES:
        return F.when(c != MISSING, c).alias(name)
    if name == "video_playback_time":
        return F.when(~c.isin(MISSING, "NaN"), c.try_cast("double")).alias(name)
    return F.when(c != MISSING, c.try_cast(NUMERIC_TYPES[name])).alias(name)


def validate(raw: DataFrame) -> DataFrame:
    """Raw lines with a ``reason`` column (null when valid)."""
    return raw.select(*RAW_FIELDS, failure_reason().alias("reason"))


def type_valid(validated: DataFrame) -> DataFrame:
    """Typed rows of the valid lines, one per distinct line.

    Lines are dealt by user before repeats are looked for: few lines repeat,
    so looking for repeats where the lines are read would hold nearly all of
    them in memory.
    """
    typed = validated.filter(F.col("reason").isNull()).select(*[typed_field(f) for f in RAW_FIELDS])
    return typed.repartition("uid").distinct()


def with_usual_gender(typed: DataFrame) -> DataFrame:
    """The typed log with the most frequent gender of each line's user.

    Of equally frequent values, missing ones counting as a value of their own,
    ``USUAL_GENDER`` holds the first as text and the first as a number: which
    order applies is known only when the whole log is coded.  A log that is
    already dealt by user, as ``type_valid`` leaves it, is not moved again.
    """
    counted = typed.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("uid", "gender")))
    value, number = F.col("gender"), F.col("gender").try_cast("decimal(38,0)")
    orders = [[value], [number.isNull(), number, value]]
    user = Window.partitionBy("uid")
    return counted.select(*typed.columns, *[
        F.min(F.struct((-F.col("_n")).alias("n"), value.isNull().alias("missing"), *[c.alias(f"o{i}") for i, c in enumerate(order)],
                       value.alias("value"))).over(user)["value"].alias(name)
        for name, order in zip(USUAL_GENDER, orders)
    ])


def quarantine(validated: DataFrame) -> DataFrame:
    """Bad lines as stored, with the first failing field."""
    return validated.filter(F.col("reason").isNotNull())


def ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed log, quarantine) of a raw log DataFrame."""
    v = validate(raw)
    return type_valid(v), quarantine(v)


def ingest_stored(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Ingest the log at ``path`` once and reuse the stored result.

    Returns ``{"quarantine": ..., "typed": ...}`` read back from the store; the
    typed log also has the usual gender of each user.
    """
    fp = input_fingerprint(spark, path)

    def build() -> dict[str, DataFrame]:
        typed, bad = ingest(read_raw_log(spark, path))
        return {"quarantine": bad, "typed": with_usual_gender(typed)}

    return materialize(spark, "typed_log", fp, build, ["quarantine", "typed"], source=path)


def ingest_behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed impression log of a data folder: one row per distinct valid line.

    The quarantine table and the typed table are written to the store; the
    result is read back from it.
    """
    return ingest_stored(spark, table_path(data_dir, "behavior_log"))["typed"].select(*RAW_FIELDS)


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines of a data folder's log, with their failing field."""
    return ingest_stored(spark, table_path(data_dir, "behavior_log"))["quarantine"]
