"""Properties of the scores that hold whatever the session settings."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanlens.plans.datasets import LoanData
from tests.helpers import rows_of


def scores_with(spark, data_dir, **conf):
    old = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        data = LoanData.load(spark, data_dir)
        return rows_of(data.scores()), rows_of(data.customers)
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


def test_results_do_not_depend_on_ansi_mode(spark, odd_dir):
    on = scores_with(spark, odd_dir, **{"spark.sql.ansi.enabled": "true"})
    off = scores_with(spark, odd_dir, **{"spark.sql.ansi.enabled": "false"})
    assert on == off


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    one = scores_with(spark, odd_dir, **{"spark.sql.shuffle.partitions": "1",
                                         "spark.sql.adaptive.enabled": "false"})
    many = scores_with(spark, odd_dir, **{"spark.sql.shuffle.partitions": "13"})
    assert one == many


def test_score_invariants(spark, small_dir):
    data = LoanData.load(spark, small_dir)
    scores = data.scores()
    excluded = data.excluded
    assert scores.join(excluded, "member_id", "left_semi").count() == 0
    total = F.col("payment_history_pts") + F.col("defaulters_history_pts") + F.col("financial_health_pts")
    assert scores.where(F.col("loan_score").isNotNull() & (F.col("loan_score") != total)).count() == 0
    assert scores.count() == scores.select("member_id").distinct().count()
    in_range = scores.where(F.col("loan_score").isNotNull()).agg(F.min("loan_score"), F.max("loan_score")).first()
    assert 290 <= in_range[0] and in_range[1] <= 2850


def test_frequency_outputs_come_sorted(spark, small_dir):
    from loanlens.plans import queries

    for name, column in (("duplicate_member_keys", "total_count"), ("purpose_frequency", "total"),
                         ("delinquency_frequency", "total"), ("distinct_employment_lengths", "customers")):
        counts = [row[column] for row in getattr(queries, name)(spark, small_dir).collect()]
        assert counts == sorted(counts, reverse=True), name
    ranked = queries.top_borrowers_by_funded(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    funded = [r.funded for r in ranked]
    assert funded == sorted(funded, reverse=True)


def test_stored_coded_policy_reproduces_the_scores(spark, odd_dir):
    from loanlens.plans import queries

    every = queries.score_custom_policy(spark, odd_dir).where(F.col("policy_name") == "coded")
    coded = every.select("member_id", "loan_score", "loan_final_grade")
    expected = LoanData.load(spark, odd_dir).scores().select("member_id", "loan_score", "loan_final_grade")
    assert rows_of(coded) == rows_of(expected)
