"""Streamed ingest: restarts lose nothing, replays double nothing, re-deliveries replace."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loanlens.plans import queries
from loanlens.sources import loan_files
from loanlens.sources.tables import read_loan_file_lines
from loanlens.streaming import loan_files as streams
from tests.helpers import rows_of


def land(lines_df, folder, deliveries):
    """Write each delivery (file_name, delivered_at) of the sample as its own landed file."""
    for i, (name, when) in enumerate(deliveries):
        part = lines_df.where((F.col("file_name") == name) & (F.col("delivered_at") == when))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"delivery_{i:03d}"))


def test_stream_restarts_to_the_batch_result(spark, small_dir, scratch_dir):
    lines = read_loan_file_lines(spark, small_dir)
    deliveries = [tuple(r) for r in lines.select("file_name", "delivered_at").distinct()
                  .orderBy("delivered_at", "file_name").collect()]
    landing = os.path.join(scratch_dir, "landing")
    log, checkpoint = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "checkpoint")
    half = len(deliveries) // 2

    # First run sees half of the deliveries, then stops.
    land(lines, landing, deliveries[:half])
    streams.run_loan_file_stream(spark, landing + "/*", log, checkpoint, max_files_per_trigger=1)
    partial = streams.current_rows(spark, log).count()
    assert partial > 0

    # The rest arrive; the restarted stream picks up only the new files.
    for i, (name, when) in enumerate(deliveries[half:], start=half):
        part = lines.where((F.col("file_name") == name) & (F.col("delivered_at") == when))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"delivery_{i:03d}"))
    streams.run_loan_file_stream(spark, landing + "/*", log, checkpoint, max_files_per_trigger=2)
    streams.run_loan_file_stream(spark, landing + "/*", log, checkpoint)

    good, _ = loan_files.ingest(lines)
    expected = rows_of(good.select("file_name", "line_no", "id", "loan_amnt", "loan_status"))
    current = streams.current_rows(spark, log)
    assert rows_of(current.select("file_name", "line_no", "id", "loan_amnt", "loan_status")) == expected


def test_replayed_micro_batch_writes_once(spark, small_dir, scratch_dir):
    lines = read_loan_file_lines(spark, small_dir)
    log = os.path.join(scratch_dir, "log")
    write = streams.write_micro_batch(log)
    write(lines, 0)
    once = streams.current_rows(spark, log).count()
    write(lines, 0)  # the same batch again, as after a failure mid-batch
    assert streams.current_rows(spark, log).count() == once
    good, _ = loan_files.ingest(lines)
    assert once == good.count()


def test_delivery_counts_follow_current_rows(spark, small_dir, scratch_dir):
    lines = read_loan_file_lines(spark, small_dir)
    log = os.path.join(scratch_dir, "log")
    streams.write_micro_batch(log)(lines, 0)
    counts = streams.delivery_counts(spark, log).collect()
    assert sum(r.good_lines for r in counts) == streams.current_rows(spark, log).count()
    assert sum(r.files for r in counts) == lines.select("file_name").distinct().count()


@pytest.mark.parametrize("files", [1, 3])
def test_stream_reads_the_whole_table(spark, small_dir, scratch_dir, files):
    folder = os.path.join(scratch_dir, f"parts{files}")
    lines = read_loan_file_lines(spark, small_dir)
    lines.repartition(files).write.parquet(f"{folder}/loan_file_lines.parquet")
    streamed = queries.stream_loan_files(spark, folder)
    expected = queries.ingest_loan_files(spark, folder).select("id", "loan_amnt", "loan_status")
    assert streamed.count() > 0
    assert rows_of(streamed.select("id", "loan_amnt", "loan_status")) == rows_of(expected)
    assert sum(r.good_lines for r in queries.stream_delivery_counts(spark, folder).collect()) == streamed.count()
