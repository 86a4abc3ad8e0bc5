"""A saved model scores a new delivery without its labels, and unknown category values as missing ones."""

from pyspark.sql import functions as F

from behavio.plans import delivery
from behavio.sources.behavior_log import ingest_behavior_log


def test_scores_ignore_labels_and_unknown_values(spark, tiny_dir):
    typed = ingest_behavior_log(spark, tiny_dir)
    half = F.pmod(F.xxhash64("uid"), F.lit(2)) == 0
    bundle = delivery.save_bundle(spark, typed.where(half))
    hidden = F.pmod(F.xxhash64("vid"), F.lit(3)) == 0
    new = typed.where(~half)

    def scored(label, channel):
        changed = new.withColumn("whether_to_keep", label)
        return {r.uid: r.score for r in delivery.score_delivery(spark, changed.withColumn(
            "installation_channel", F.when(~hidden, F.col("installation_channel")).otherwise(channel)), bundle).collect()}

    plain = scored(F.col("whether_to_keep"), F.lit(None))
    assert set(plain) == {r.uid for r in new.select("uid").distinct().collect()} and all(0 <= s <= 1 for s in plain.values())
    assert len(set(plain.values())) > 1
    # Made-up labels and a made-up channel that no earlier delivery had.
    assert scored(1 - F.col("whether_to_keep"), F.lit("new-channel")) == plain


def test_features_are_built_once_for_fitting(spark, tiny_dir, monkeypatch):
    fitted = []

    def fit(train, names, estimator):
        fitted.append(train.is_cached)
        return fit_pipeline(train, names, estimator)

    fit_pipeline = delivery.M.fit_pipeline
    monkeypatch.setattr(delivery.M, "fit_pipeline", fit)
    monkeypatch.setitem(delivery.MODEL, "max_iter", 1)
    delivery.save_bundle(spark, ingest_behavior_log(spark, tiny_dir))
    assert fitted == [True]
