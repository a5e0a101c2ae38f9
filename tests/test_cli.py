"""The command-line runner drives the same jobs."""

from __future__ import annotations

from loanlens.__main__ import run


def test_refresh_publishes_scores_and_snapshots(spark, tiny_dir):
    report = run(spark, "refresh", tiny_dir, "2020-06-30 00:00:00", database="loans_cli_test").collect()
    assert len(report) == 1 and report[0]["count"] > 0
    assert spark.catalog.tableExists("loans_cli_test.consolidated_loans_snapshot")


def test_clean_reports_every_table(spark, tiny_dir):
    names = {r.table_name for r in run(spark, "clean", tiny_dir, "2020-06-30 00:00:00").collect()}
    assert names == {"customers", "loans", "repayments", "delinquencies", "flagged_members", "record_details"}


def test_ingest_and_stream_agree(spark, tiny_dir):
    ingested = {(r.file_name, r["count"]) for r in run(spark, "ingest", tiny_dir, "2020-06-30 00:00:00").collect()}
    streamed = run(spark, "stream", tiny_dir, "2020-06-30 00:00:00").collect()
    assert sum(n for _, n in ingested) == sum(r.good_lines for r in streamed)
