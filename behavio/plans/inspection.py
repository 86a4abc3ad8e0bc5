"""What retention models rest on: the gain of each block of features, and the splits of a saved model."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from behavio.plans import models as M
from behavio.plans.boosting import rated_features
from behavio.plans.rates import labelled_users
from behavio.plans.retention import LABEL, features_of, user_spine
from behavio.plans.training import saved_retention_model
from behavio.session import run_dir

BLOCKS = [
    "time_delta_features", "completion_features", "engagement_totals", "watch_time_features", "breadth_features",
    "completion_bands", "band_engagement", "engagement_rates", "label_rate_features", "tag_features",
    "active_hour_features", "recency_features", "gap_features", "recommendation_features", "hot_creator_features",
    "hot_video_features", "content_age_features", "cohort_features",
]
FOLDS = 3
FOLD_SEED = 2018
MODEL = dict(max_iter=20, step=0.1, depth=4, seed=2018, validation=None)
PARALLEL = 6  # models that are trained at the same time


def block_gains(folds: list[DataFrame], blocks: dict[str, list[str]], model: dict = MODEL) -> DataFrame:
    """``block, auc_all, auc_without, gain``: mean areas over the folds with all columns and without each block's.

    The table of a fold has ``label``, ``is_test`` and the features.  Models are
    independent of each other, so they are fitted as concurrent jobs.
    """
    names = [c for columns in blocks.values() for c in columns]

    def area(task: tuple[DataFrame, str | None]) -> float:
        fold, left_out = task
        features = [c for c in names if left_out is None or c not in blocks[left_out]]
        fitted = M.fit_pipeline(fold.where("not is_test"), features, M.gbt(label="label", **model))
        return M.roc_auc(M.positive_score(fitted.transform(fold.where("is_test"))), "label", "score")

    tasks = [(fold, block) for block in (None, *blocks) for fold in folds]
    with ThreadPoolExecutor(PARALLEL) as pool:
        areas = list(pool.map(area, tasks))
    whole, *without = [sum(areas[i:i + len(folds)]) / len(folds) for i in range(0, len(areas), len(folds))]
    rows = [(block, whole, mean, whole - mean) for block, mean in zip(blocks, without, strict=True)]
    return folds[0].sparkSession.createDataFrame(rows, "block string, auc_all double, auc_without double, gain double")


def feature_block_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each block of retention features adds to the area under the ROC curve.

    Rates of category values are fitted anew for each fold, on the other folds' labels.
    """
    built = features_of(spark, data_dir)
    blocks = {name: getattr(built, name)().drop("uid").columns for name in BLOCKS}
    blocks["user_spine"] = user_spine(spark, data_dir).drop("uid", LABEL).columns
    names = [c for columns in blocks.values() for c in columns]
    users = labelled_users(user_spine(spark, data_dir)).withColumn("fold", M.hash_fold(F.col("uid"), FOLDS, FOLD_SEED))
    out, folds = run_dir(spark, "feature_block_gain"), []
    for fold in range(FOLDS):
        table = rated_features(spark, data_dir, users.where(F.col("fold") != fold)).drop(LABEL).join(users, "uid")
        table = M.fill_features(table.withColumn("is_test", F.col("fold") == fold), names)
        table.write.parquet(f"{out}/fold-{fold}")
        # In the order of the users, so that a second run adds up the same numbers in the same order.
        folds.append(M.gathered(spark.read.parquet(f"{out}/fold-{fold}"), "uid"))
    gains = block_gains(folds, blocks)
    for table in folds:
        table.unpersist()
    return gains


def split_counts(spark: SparkSession, path: str) -> DataFrame:
    """``feature, split_count`` of a saved pipeline of an assembler and boosted trees; 0 for features that no tree uses.

    The model is saved as a table with a row for each node of each tree; a
    node that tests no feature is a leaf.
    """
    names = PipelineModel.load(path).stages[0].getInputCols()
    tested = spark.read.parquet(f"{path}/stages/1_*/data").select(F.col("nodeData.split.featureIndex").alias("number")).where("number >= 0")
    features = spark.createDataFrame(list(enumerate(names)), "number int, feature string")
    counts = tested.groupBy("number").agg(F.count(F.lit(1)).alias("split_count"))
    return features.join(counts, "number", "left").select("feature", F.coalesce("split_count", F.lit(0)).cast("long").alias("split_count"))


def retention_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the trees of the saved retention model split on each feature, also written as text."""
    counts = split_counts(spark, saved_retention_model(spark, data_dir))
    out = run_dir(spark, "retention_split_counts")
    counts.write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    counts.select(F.concat_ws(", ", "feature", "split_count")).coalesce(1).write.text(f"{out}/text")
    return counts
