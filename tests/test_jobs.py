"""Whole jobs: what they write reads back the same, and reruns replace, never add."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from loanlens.operators import entities
from loanlens.plans import jobs, refresh
from loanlens.plans.datasets import LoanData
from loanlens.sources import catalog, storage
from loanlens.sources.storage import read_csv, write_single_csv
from tests.helpers import rows_of


def test_split_job_writes_every_row_and_reruns_cleanly(spark, tiny_dir, scratch_dir):
    data = LoanData.load(spark, tiny_dir)
    raw_rows = data.raw.count()
    first = {r.entity: r.row_count for r in jobs.split_raw_loans(data, scratch_dir).collect()}
    second = {r.entity: r.row_count for r in jobs.split_raw_loans(data, scratch_dir).collect()}
    assert first == second == {e: raw_rows for e in ("customers", "loans", "repayments", "defaulters")}


def test_single_csv_round_trip_keeps_text(spark, scratch_dir):
    # Made-up text with quotes, commas, padding and line breaks.
    rows = [("a", 'say "hi", ok', "  padded  ", 1.5), ("b", "", None, None), ("c", "line\nbreak", ",", -0.25)]
    df = spark.createDataFrame(rows, "k string, text string, other string, x double")
    path = os.path.join(scratch_dir, "one")
    write_single_csv(df, path)
    assert len(glob.glob(os.path.join(path, "*.csv"))) == 1
    back = read_csv(spark, path, schema="k string, text string, other string, x double")
    got = {r.k: r for r in back.collect()}
    assert got["a"].text == 'say "hi", ok' and got["a"].other == "  padded  " and got["a"].x == 1.5
    assert got["c"].text == "line\nbreak" and got["c"].other == ","
    assert got["b"].text in ("", None)


def test_many_tasks_write_one_csv_file(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(storage, "BLOCK_BYTES", 1000)
    # Made-up text whose quotes and line breaks fall on the borders of blocks.
    df = spark.range(0, 600, 1, 5).selectExpr("id", "concat('a \"b\",\n', repeat('é', cast(id % 40 as int))) AS text")
    path = os.path.join(scratch_dir, "one file")
    for _ in range(2):
        assert write_single_csv(df, path) == 600
        assert len(glob.glob(os.path.join(path, "*.csv"))) == 1
        assert rows_of(read_csv(spark, path, schema="id bigint, text string")) == rows_of(df)
    assert write_single_csv(df.limit(0), path) == 0
    assert read_csv(spark, path).columns == ["id", "text"]
    assert not [name for _, _, names in os.walk(f"{path}_parts") for name in names if name.endswith(".csv")]


def test_export_single_csv_round_trips_entities(spark, tiny_dir, scratch_dir):
    data = LoanData.load(spark, tiny_dir)
    report = {r.entity: r for r in jobs.export_single_csv(data, scratch_dir).collect()}
    assert all(r.files == 1 for r in report.values())
    split = entities.split_loans(data.keyed)
    back = read_csv(spark, os.path.join(scratch_dir, "export", "loans"), schema=", ".join(
        f"{name} {kind}" for name, kind in split.dtypes))
    # Empty text and NULL both travel as an empty field, so compare them alike.
    def blank_as_null(counter):
        return sorted(tuple(None if v == "" else v for v in row) for row in counter.elements())
    assert blank_as_null(rows_of(back)) == blank_as_null(rows_of(split))


def test_clean_tables_have_csv_copies(spark, tiny_dir, scratch_dir):
    data = LoanData.load(spark, tiny_dir)
    stored = jobs.clean_loans(data, scratch_dir)
    copy = spark.read.option("header", "true").csv(os.path.join(scratch_dir, "cleaned", "loans_csv"))
    assert stored.count() == copy.count() == data.loans.count()


def test_consolidated_view_moves_loans_by_short_keys(spark, tiny_dir, scratch_dir):
    database = "loans_view_plan_test"
    jobs.publish_tables(LoanData.load(spark, tiny_dir), database, scratch_dir)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.create_consolidated_view(spark, database)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("hashpartitioning(loan_id") == 2  # the loans and their repayments
    assert "hashpartitioning(member_id" not in plan


def test_rescoring_stores_short_borrower_keys(spark, tiny_dir, scratch_dir):
    arrivals = refresh.Arrivals.load(spark, tiny_dir)
    refresh.refresh_scores_changed(
        arrivals, "loans_short_keys_test", scratch_dir, "2019-10-01 00:00:00", "2019-10-02 00:00:00")
    for name in ("keys", "members"):
        folder, = glob.glob(os.path.join(scratch_dir, "processed", "touched", "*", name))
        assert dict(spark.read.parquet(folder).dtypes)["member_id"] == "binary"


def test_publish_then_snapshot_is_idempotent(spark, tiny_dir, scratch_dir):
    data = LoanData.load(spark, tiny_dir)
    database = "loans_publish_test"
    counts = {r.table_name: r.row_count for r in jobs.publish_tables(data, database, scratch_dir).collect()}
    assert counts["loans"] == data.loans.count()
    assert counts["customers_new"] == data.deduped["customers_new"].count()
    view = jobs.create_consolidated_view(spark, database)
    assert view.select("loan_id").distinct().count() == view.count()
    snap = jobs.refresh_snapshot(spark, database, scratch_dir, "2019-12-31 00:00:00")
    first = rows_of(snap)
    location = jobs.current_location(spark, database, jobs.SNAPSHOT_TABLE)
    again = jobs.refresh_snapshot(spark, database, scratch_dir, "2019-12-31 00:00:00")
    assert rows_of(again) == first
    assert jobs.current_location(spark, database, jobs.SNAPSHOT_TABLE) != location
    assert rows_of(spark.read.parquet(location)) == first  # the old snapshot is untouched
    assert snap.where(F.col("as_of").isNull()).count() == 0
    # Republishing moves every table to a new run; the old one stays readable.
    old = catalog.current_run(spark, database)
    jobs.publish_tables(data, database, scratch_dir)
    assert catalog.current_run(spark, database) != old
    assert catalog.table_of_run(spark, database, "loans", old).count() == counts["loans"]


def test_the_catalog_forgets_old_runs_but_never_the_current_one(spark, tiny_dir, scratch_dir, monkeypatch):
    database = "loans_retention_test"
    monkeypatch.setattr(catalog, "KEPT_RUNS", 2)
    runs = []
    for _ in range(3):
        jobs.publish_tables(LoanData.load(spark, tiny_dir), database, scratch_dir)
        runs.append(catalog.current_run(spark, database))
    listed = {row[0] for row in spark.sql(f"SHOW PARTITIONS {database}.loans_runs").collect()}
    assert listed == {f"run={run}" for run in sorted(runs)[-2:]} | {f"run={runs[-1]}"}
    assert spark.table(f"{database}.loans").count() > 0
    assert spark.read.parquet(f"{scratch_dir}/published/loans/run={runs[0]}").count() > 0


def test_published_names_switch_together(spark, tiny_dir, scratch_dir, monkeypatch):
    database = "loans_switch_test"
    names = [*jobs.PUBLISHED_TABLES, jobs.EXCLUSION_TABLE]
    whole = LoanData.load(spark, tiny_dir)
    part = LoanData(whole.raw.where("grade = 'A'"), whole.member_exclusions)

    def shown():
        return {name: spark.table(f"{database}.{name}").count() for name in names}

    jobs.publish_tables(whole, database, scratch_dir)
    before = shown()

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(catalog, "point_table_at", stop)
        with pytest.raises(InterruptedError):
            jobs.publish_tables(part, database, scratch_dir)
    assert shown() == before
    reported = {r.table_name: r.row_count for r in jobs.publish_tables(part, database, scratch_dir).collect()}
    after = shown()
    assert 0 < after["loans"] < before["loans"]
    assert {name: after[name] for name in reported} == reported


def test_published_names_read_only_the_current_run(spark, tiny_dir, scratch_dir):
    database = "loans_pruning_test"
    data = LoanData.load(spark, tiny_dir)
    for _ in range(2):
        jobs.publish_tables(data, database, scratch_dir)
    files = spark.table(f"{database}.loans").select(F.input_file_name().alias("file")).distinct().collect()
    assert files and all(catalog.current_run(spark, database) in row.file for row in files)
    plan = spark.table(f"{database}.loans")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run" in plan


def test_scoring_job_reads_published_tables(spark, tiny_dir, scratch_dir):
    data = LoanData.load(spark, tiny_dir)
    database = "loans_scoring_test"
    jobs.publish_tables(data, database, scratch_dir)
    stored = jobs.score_loans(spark, database, scratch_dir)
    assert rows_of(stored) == rows_of(LoanData.load(spark, tiny_dir).scores())
    view = jobs.create_consolidated_view(spark, database)
    assert view.count() == view.select("loan_id").distinct().count()


def test_refresh_follows_the_tables_of_its_own_folder(spark, tiny_dir, scratch_dir):
    from loanlens.plans import queries

    def lay_out(folder, loans):
        loans.write.mode("overwrite").parquet(f"{folder}/loan_records.parquet")
        spark.read.parquet(f"{tiny_dir}/member_exclusions.parquet").write.mode("overwrite").parquet(
            f"{folder}/member_exclusions.parquet")

    records = spark.read.parquet(f"{tiny_dir}/loan_records.parquet")
    one, two = f"{scratch_dir}/one/loans", f"{scratch_dir}/two/loans"
    lay_out(one, records)
    lay_out(two, records.where("grade = 'A'"))
    whole = queries.refresh_snapshot(spark, one).count()
    part = queries.refresh_snapshot(spark, two).count()
    assert 0 < part < whole
    lay_out(one, records.where("grade = 'A'"))
    assert queries.refresh_snapshot(spark, one).count() == part
