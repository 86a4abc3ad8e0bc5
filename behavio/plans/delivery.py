"""Scoring of new log deliveries with a saved model.

``save_bundle`` fits a retention model on one delivery and keeps all that
scoring needs in one folder: the category codes, the retention rates of
category values, the names of the features in order, and the model.
``score_delivery`` applies them to any later delivery.  It trains nothing and
ignores the delivery's own labels; a category value without a code counts as
missing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from behavio.operators.encode import fit_dictionary
from behavio.plans import models as M
from behavio.plans.clean import ENCODED, clean_log
from behavio.plans.retention import LABEL, RATE_ATTRIBUTES, RetentionFeatures
from behavio.plans.rates import labelled_users, mean_rates, seen_values, value_rates
from behavio.session import run_dir, shuffles_for

MODEL = dict(max_iter=60, step=0.1, depth=5, seed=2018)
VALIDATION_SEED = 2019


def complete_dictionary(dictionary: DataFrame) -> DataFrame:
    """The dictionary with a code for missing values in every column, also where none was missing so far."""
    last = dictionary.groupBy("column_name").agg(
        F.lit(None).cast("string").alias("raw_value"), (F.max("code") + 1).alias("code"), F.bool_or(F.col("raw_value").isNull()).alias("known")
    )
    return dictionary.unionByName(last.where("not known").drop("known"))


def known_values(typed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The typed log with category values that have no code made missing."""
    out = typed
    for c in ENCODED:
        known = dictionary.where((F.col("column_name") == c) & F.col("raw_value").isNotNull()).select(F.col("raw_value").alias("_known"))
        out = out.join(known, F.col(c).cast("string") == F.col("_known"), "left")
        out = out.withColumn(c, F.when(F.col("_known").isNotNull(), F.col(c))).drop("_known")
    return out


def delivery_features(spark: SparkSession, typed: DataFrame, dictionary: DataFrame, folder: str) -> tuple[RetentionFeatures, DataFrame]:
    """The feature tables of a delivery; those that several blocks read are stored in ``folder``."""
    def stored(name: str, build) -> DataFrame:
        build().write.parquet(f"{folder}/{name}", compression="zstd")
        return spark.read.parquet(f"{folder}/{name}")

    log = stored("log", lambda: clean_log(known_values(typed, dictionary).repartition("uid"), dictionary))
    return RetentionFeatures(log, stored), stored("seen", lambda: seen_values(log))


def with_rates(features: RetentionFeatures, seen: DataFrame, rates: DataFrame) -> DataFrame:
    """All features of a delivery, without its labels, and with the given rates of values."""
    known = mean_rates(seen.join(rates, ["attribute", "value"], "left"))
    return features.feature_table().drop(LABEL, *RATE_ATTRIBUTES.values()).join(known, "uid")


def save_bundle(spark: SparkSession, typed: DataFrame) -> str:
    """Fit a retention model on the labelled users of a typed log; the folder with all that scoring needs."""
    bundle = run_dir(spark, "retention_bundle")
    complete_dictionary(fit_dictionary(typed, ENCODED)).write.parquet(f"{bundle}/dictionary")
    dictionary, folder = spark.read.parquet(f"{bundle}/dictionary"), run_dir(spark, "retention_delivery")
    with shuffles_for(spark, typed.count()):
        features, seen = delivery_features(spark, typed, dictionary, folder)
        labels = labelled_users(features.users)
        value_rates(seen, labels).write.parquet(f"{bundle}/rates")
        table = with_rates(features, seen, spark.read.parquet(f"{bundle}/rates")).join(labels, "uid")
        # Fitting reads the table several times, and each time would build all features anew.
        table.write.parquet(f"{folder}/training", compression="zstd")
    table = spark.read.parquet(f"{folder}/training")
    names = M.feature_columns(table, ["uid", "label"])
    train = M.gathered(M.with_validation(M.fill_features(table, names), "uid", VALIDATION_SEED), "uid")
    M.fit_pipeline(train, names, M.gbt(label="label", **MODEL)).write().save(f"{bundle}/model")
    train.unpersist()
    return bundle


def score_delivery(spark: SparkSession, typed: DataFrame, bundle: str) -> DataFrame:
    """``uid`` and ``score``, the probability of being retained, of every user of a typed log."""
    model = PipelineModel.load(f"{bundle}/model")
    unlabelled = typed.withColumn(LABEL, F.lit(None).cast("int"))
    folder = run_dir(spark, "retention_delivery")
    with shuffles_for(spark, typed.count()):
        features, seen = delivery_features(spark, unlabelled, spark.read.parquet(f"{bundle}/dictionary"), folder)
        table = M.fill_features(with_rates(features, seen, spark.read.parquet(f"{bundle}/rates")), model.stages[0].getInputCols())
        M.positive_score(model.transform(table)).select("uid", "score").write.parquet(f"{folder}/scores")
    return spark.read.parquet(f"{folder}/scores")
