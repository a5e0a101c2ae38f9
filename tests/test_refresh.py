"""The daily refresh: what arrived by a time counts, and runs compare as defined."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from loanlens.operators import reports, servicing
from loanlens.plans import queries, refresh
from loanlens.plans.datasets import LoanData
from loanlens.schemas import LOAN_UPDATES_DDL
from loanlens.sources.tables import read_loan_updates
from loanlens.streaming import loan_updates as streams
from tests.helpers import rows_of

LATE = "2030-01-01 00:00:00"


def test_without_arrivals_the_scores_are_those_of_the_extract(spark, tiny_dir, scratch_dir):
    arrivals = refresh.Arrivals.load(spark, tiny_dir)
    quiet = replace(arrivals, lines=arrivals.lines.limit(0), updates=arrivals.updates.limit(0))
    scores = refresh.refresh_scores(quiet, "loans_refresh_test", scratch_dir, LATE)
    assert rows_of(scores.drop("as_of")) == rows_of(LoanData.load(spark, tiny_dir).scores())


def test_each_run_keeps_its_own_scores(spark, tiny_dir, scratch_dir):
    arrivals = refresh.Arrivals.load(spark, tiny_dir)
    first = rows_of(refresh.refresh_scores(arrivals, "loans_runs_test", scratch_dir, "2019-02-01 00:00:00"))
    refresh.refresh_scores(arrivals, "loans_runs_test", scratch_dir, LATE)
    assert rows_of(spark.table("loans_runs_test.loan_scores_20190201000000")) == first
    again = refresh.refresh_scores(arrivals, "loans_runs_test", scratch_dir, "2019-02-01 00:00:00")
    assert rows_of(again) == first


def test_latest_update_replaces_the_state_with_its_nulls(spark, tiny_dir):
    # Made-up updates: late, corrected, without a loan and for an unknown loan.
    updates = spark.sql("""
        SELECT * FROM VALUES
            (1L, 'a', TIMESTAMP_NTZ '2019-03-01', 'Current', 10D), (2L, 'a', TIMESTAMP_NTZ '2019-02-01', 'Late', 5D),
            (3L, 'a', TIMESTAMP_NTZ '2019-03-01', NULL, NULL), (4L, NULL, TIMESTAMP_NTZ '2019-04-01', 'Current', 1D),
            (5L, 'z', TIMESTAMP_NTZ '2019-04-01', 'Current', 1D)
        AS t(update_id, loan_id, updated_at, loan_status, total_pymnt)""")
    rest = [F.lit(None).cast(kind).alias(name) for name, kind in (
        part.split() for part in LOAN_UPDATES_DDL.split(", ")) if name not in updates.columns]
    latest = servicing.latest_updates(updates.select("*", *rest))
    assert {r.loan_id: r.update_id for r in latest.collect()} == {"a": 3, "z": 5}
    records = queries.read_loan_records(spark, tiny_dir).limit(2)
    ids = [r.id for r in records.select("id").collect()]
    raw = records.withColumn("id", F.when(F.col("id") == ids[0], "a").otherwise("b")).withColumn(
        "loan_status", F.lit("Default"))
    assert {r.id: r.loan_status for r in servicing.apply_updates(raw, latest).collect()} == {"a": None, "b": "Default"}


def test_updates_are_stored_beside_whole_rows(spark, tiny_dir, scratch_dir):
    arrivals = refresh.Arrivals.load(spark, tiny_dir)
    data = refresh.store_extract(arrivals, scratch_dir)
    current = refresh.current_rows(arrivals)[0]
    assert rows_of(data.raw) == rows_of(current)
    assert rows_of(data.scores()) == rows_of(LoanData(current, arrivals.exclusions).scores())
    # Whole rows stay where they were read: the extract's own are stored without a shuffle.
    stored = rows_of(spark.read.schema(data.raw.schema).parquet(f"{scratch_dir}/raw/current_loans/*"))
    assert not rows_of(arrivals.records.select(data.raw.columns)) - stored


def test_drift_names_every_change(spark):
    schema = "member_id string, loan_score decimal(17,4), loan_final_grade string"
    frame = "SELECT member_id, CAST(s AS DECIMAL(17,4)) AS loan_score, g AS loan_final_grade FROM VALUES {} AS t(member_id, s, g)"
    earlier = spark.sql(frame.format("('up', 800, 'D'), ('down', 2600, 'A'), ('same', 1, 'F'), ('gone', 1, 'F'), "
                                     "('none', NULL, NULL), ('two', 900, 'D'), ('two', 2600, 'A'), ('two', NULL, NULL)"))
    later = spark.sql(frame.format("('up', 2600, 'A'), ('down', 800, 'D'), ('same', 2, 'F'), ('new', 1, 'F'), "
                                   "('none', 1, 'F'), ('two', 900, 'D')"))
    expected = {"up": "better", "down": "worse", "same": "same", "gone": "left", "new": "entered",
                "none": "unknown", "two": "same"}
    assert {r.member_id: r.change for r in reports.score_drift(earlier, later).collect()} == expected
    empty = spark.createDataFrame([], schema)
    assert {r.change for r in reports.score_drift(empty, later).collect()} == {"entered"}


def test_backtest_counts_open_loans_by_their_outcome(spark):
    scored = spark.createDataFrame(
        [("m1", "1", "Current", "A"), ("m2", "2", "Late", "A"), ("m3", "3", "CHARGED OFF", "A"), ("m4", "4", None, None)],
        "member_id string, id string, loan_status string, loan_final_grade string")
    latest = spark.createDataFrame([("1", "Charged Off"), ("4", None)], "loan_id string, loan_status string")
    rows = {r.loan_final_grade: (r.members, r.charged_off) for r in reports.score_backtest(scored, latest).collect()}
    assert rows == {"A": (2, 1), None: (1, 0)}


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_every_borrower_is_scored_or_explained(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    data = LoanData.load(spark, data_dir)
    unscored = {r.member_id: r.reason for r in queries.unscored_members(spark, data_dir).collect()}
    members = {r.member_id for r in data.keyed.select("member_id").distinct().collect()}
    scored = {r.member_id for r in data.scores().select("member_id").collect()}
    assert not scored & set(unscored) and scored | set(unscored) == members
    has_customer = {r.member_id for r in data.customers.select("member_id").collect()}
    assert not has_customer & {m for m, why in unscored.items() if why == "no_income"}


def test_late_rows_show_one_pair_of_grades_per_borrower(spark, small_dir):
    rows = queries.late_delivery_impact(spark, small_dir).collect()
    assert rows and len({(r.file_name, r.line_no) for r in rows}) == len(rows)
    assert all(r.late or r.redelivered for r in rows)
    pairs = {(r.member_id, r.grade_with, r.grade_without) for r in rows}
    assert len(pairs) == len({r.member_id for r in rows})


def test_update_stream_restarts_to_the_latest_states(spark, tiny_dir, scratch_dir):
    updates = read_loan_updates(spark, tiny_dir)
    landing, log, checkpoint = (os.path.join(scratch_dir, name) for name in ("landing", "log", "checkpoint"))
    updates.where("update_id % 2 = 1").repartition(2).write.parquet(landing)
    streams.run_loan_update_stream(spark, landing, log, checkpoint, max_files_per_trigger=1)
    updates.where("update_id % 2 = 0").repartition(2).write.mode("append").parquet(landing)
    streams.run_loan_update_stream(spark, landing, log, checkpoint)
    streams.run_loan_update_stream(spark, landing, log, checkpoint)
    assert rows_of(streams.current_states(spark, log)) == rows_of(servicing.latest_updates(updates))
