"""Readers for the input tables of both data sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a data folder, with all files it has now."""
    return spark.read.parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema`` from UTF-8 CSV files with a header line.

    Columns are found by name, so others, such as a row number without a
    name, are left out.  Quoted text may hold commas, doubled quotation marks
    and line breaks and comes back as it was; empty text is null, and so is a
    number that is missing or NaN.
    """
    text = spark.read.csv(path, header=True, multiLine=True, escape='"', lineSep="\n", encoding="UTF-8",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    fields = T.StructType.fromDDL(schema)
    values = [F.nullif(F.col(f.name), F.lit("")).cast(f.dataType) for f in fields]
    return text.select(*[
        (F.when(~F.isnan(v), v) if f.dataType == T.DoubleType() else v).alias(f.name) for f, v in zip(fields, values)
    ])


def import_comments(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Order comments of training and test users, stacked, with their ``source``."""
    train, test = (read_csv_table(spark, path, ORDER_SCHEMAS["user_comment"]) for path in (train_path, test_path))
    return train.withColumn("source", F.lit("train")).unionByName(test.withColumn("source", F.lit("test")))


# Input schemas of the travel order-propensity tables.
ORDER_SCHEMAS = {
    "order_future": "userid bigint, orderType int, split string",
    "user_profile": "userid bigint, gender string, province string, age string",
    "user_action": "userid bigint, actionType int, actionTime bigint",
    "order_history": (
        "userid bigint, orderid bigint, orderTime bigint, orderType int, "
        "city string, country string, continent string"
    ),
    "user_comment": (
        "userid bigint, orderid bigint, rating double, tags string, commentsKeyWords string"
    ),
    "user_extra": "userid bigint, ext_0 double, ext_1 double, ext_2 double, ext_3 double",
}


def read_order_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six order-propensity tables, each with exact repeated rows removed.

    Repeated rows are copies in the source, so every feature counts them once.
    """
    return {name: read_table(spark, data_dir, name).distinct() for name in ORDER_SCHEMAS}
