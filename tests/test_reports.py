"""Reports over tables that are empty or hold repeated borrowers, and long policy lists."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanlens.operators import reports, scoring
from loanlens.plans.datasets import LoanData
from loanlens.sources.tables import read_score_policies


def test_exclusion_impact_lists_tables_without_rows(spark):
    per_key = spark.createDataFrame([("loans", "a", 2), ("loans", "b", 1)], "table_name string, member_id string, rows bigint")
    listed = spark.createDataFrame([("a",)], "member_id string")
    found = reports.exclusion_impact_from_counts(per_key, listed, ["loans", "delinquencies"])
    assert sorted(map(tuple, found.collect())) == [("delinquencies", 0, 0, 0), ("loans", 3, 1, 1)]


def test_grade_changes_count_borrowers_once(spark, tiny_dir):
    inputs = LoanData.load(spark, tiny_dir).scoring_inputs
    once = reports.policy_grade_changes(inputs).collect()
    assert sorted(map(str, reports.policy_grade_changes(inputs.union(inputs)).collect())) == sorted(map(str, once))


def test_any_number_of_policies_is_scored(spark, tiny_dir):
    inputs = LoanData.load(spark, tiny_dir).scoring_inputs.limit(3)
    one = read_score_policies(spark, tiny_dir).limit(1)
    many = one.drop("policy_name").crossJoin(spark.range(1500).select(F.col("id").cast("string").alias("policy_name")))
    assert scoring.score_every_policy(inputs, many).count() == 1500 * inputs.count()
