"""Gains of feature blocks, and counts of a saved model's splits."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from behavio.plans import inspection


def made_up_users(spark):
    """The label is told by ``a``; ``b`` says nothing and ``c`` never changes."""
    n = F.col("id")
    return spark.range(300).select(
        n.alias("uid"), (n % 10).cast("double").alias("a"), (n * 13 % 7).cast("double").alias("b"), F.lit(1.0).alias("c"), (n % 10 > 4).cast("int").alias("label"))


def test_only_the_telling_block_has_a_gain(spark):
    folds = [made_up_users(spark).withColumn("is_test", F.col("uid") % 3 == fold) for fold in range(3)]
    model = dict(max_iter=2, depth=2, validation=None)
    got = {r.block: r for r in inspection.block_gains(folds, {"first": ["a"], "rest": ["b", "c"]}, model).collect()}
    assert set(got) == {"first", "rest"} and all(r.auc_all == 1 and r.gain == r.auc_all - r.auc_without for r in got.values())
    assert got["first"].auc_without < 0.7 and got["rest"].gain == 0


def test_splits_are_counted_over_all_trees(spark, tmp_path):
    stages = [VectorAssembler(inputCols=["b", "a", "c"], outputCol="features"), GBTClassifier(maxIter=3, maxDepth=1)]
    Pipeline(stages=stages).fit(made_up_users(spark)).write().save(str(tmp_path / "model"))
    got = {r.feature: r.split_count for r in inspection.split_counts(spark, str(tmp_path / "model")).collect()}
    assert got == {"a": 3, "b": 0, "c": 0}  # one split at a > 4 in each tree
