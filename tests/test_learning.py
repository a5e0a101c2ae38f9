"""The learned models: split by borrower, a planted signal found, honest comparison of weights."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanlens.operators import learning
from loanlens.plans.datasets import LoanData


def test_default_model_held_out_quality(spark, small_dir):
    features = learning.loan_features(LoanData.load(spark, small_dir).keyed)
    scored, auc = learning.default_risk_model(features)
    assert 0.4 < auc < 1.0
    sides = scored.groupBy("member_id").agg(F.count_distinct("split").alias("n"))
    assert sides.where("n > 1").count() == 0
    assert scored.count() == features.count()
    probabilities = [r.charge_off_probability for r in scored.select("charge_off_probability").collect()]
    assert all(0.0 <= p <= 1.0 for p in probabilities)


def test_fitted_weights_separate_at_least_as_well(spark, small_dir):
    data = LoanData.load(spark, small_dir)
    rows = {r[0]: r for r in learning.fit_component_weights(learning.component_sums(data.scoring_inputs))}
    fitted = rows["fitted"]
    assert abs(sum(fitted[1:4]) - 1.0) < 1e-3
    assert fitted[4] >= rows["coded"][4] - 0.05


def test_default_model_learns_a_planted_signal(spark, small_dir):
    # Made-up outcomes: loans above a rate of 12 percent fail.
    features = learning.loan_features(LoanData.load(spark, small_dir).keyed)
    planted = features.withColumn("label", (F.coalesce("interest_rate", F.lit(0.0)) > 12).cast("double"))
    _, auc = learning.default_risk_model(planted)
    assert auc > 0.95
