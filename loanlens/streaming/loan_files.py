"""Continuous ingest of delivered loan files with Structured Streaming.

Lines arrive as files in a landing folder. Each micro-batch is parsed with
the same expressions as the batch ingest and appended to a log under its own
``batch=N`` folder; a micro-batch that is replayed after a failure overwrites
exactly that folder, so the log is exactly-once. Progress lives in the
stream's checkpoint, so a stopped stream resumes where it left off.

The log holds three parts: parsed good rows (with the delivery they came
from), quarantined lines, and the deliveries seen. Reading the current state
keeps, for each file, only the rows of its latest delivery, and one row per
line, which is how a re-delivered file replaces its earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from loanlens.operators.reports import business_date_of
from loanlens.schemas import LOAN_FILE_LINES_DDL
from loanlens.sources.loan_files import malformed_rows, parse_lines, typed_rows


def write_micro_batch(log_path: str):
    """A ``foreachBatch`` function appending one parsed micro-batch to the log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.dropDuplicates(["file_name", "line_no", "delivered_at"])
        parsed = parse_lines(lines)
        good = typed_rows(parsed, keep=("file_name", "line_no", "delivered_at"))
        good.write.mode("overwrite").parquet(f"{log_path}/rows/batch={batch_id}")
        malformed_rows(parsed).write.mode("overwrite").parquet(f"{log_path}/quarantine/batch={batch_id}")
        lines.select("file_name", "delivered_at").distinct().write.mode("overwrite").parquet(
            f"{log_path}/deliveries/batch={batch_id}"
        )

    return write


def run_loan_file_stream(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Process every file available at ``source`` and stop.

    ``source`` is a path, or a pattern that matches the table whether it is one
    file or a folder of part files.
    Progress is kept in ``checkpoint``: a rerun picks up only files it has not
    processed yet, and a micro-batch cut short is replayed into the same log
    folder.
    """
    reader = spark.readStream.schema(LOAN_FILE_LINES_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    query = (
        stream.writeStream.foreachBatch(write_micro_batch(log_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A log part, or an empty frame if the stream has not written one yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def current_rows(spark: SparkSession, log_path: str) -> DataFrame:
    """Rows of each file's latest delivery seen so far, one per (file_name, line_no)."""
    rows = _read_log(spark, f"{log_path}/rows", _ROWS_SCHEMA).drop("batch")
    deliveries = _read_log(spark, f"{log_path}/deliveries", "file_name string, delivered_at timestamp_ntz")
    latest = deliveries.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    current = rows.join(latest, on=["file_name", "delivered_at"], how="left_semi")
    return current.dropDuplicates(["file_name", "line_no"])


def delivery_counts(spark: SparkSession, log_path: str) -> DataFrame:
    """Per business date: distinct files delivered and good lines of their latest deliveries."""
    deliveries = _read_log(spark, f"{log_path}/deliveries", "file_name string, delivered_at timestamp_ntz")
    files = deliveries.groupBy(business_date_of("file_name").alias("business_date")).agg(
        F.count_distinct("file_name").alias("files")
    )
    lines = current_rows(spark, log_path).groupBy(
        business_date_of("file_name").alias("business_date")
    ).agg(F.count(F.lit(1)).alias("good_lines"))
    return files.join(lines, on="business_date", how="left").select(
        "business_date", "files", F.coalesce(F.col("good_lines"), F.lit(0)).cast("bigint").alias("good_lines")
    )


def _rows_schema() -> str:
    from loanlens.schemas import RAW_LOAN_COLUMNS

    cols = ", ".join(f"`{n}` {t}" for n, t in RAW_LOAN_COLUMNS)
    return f"file_name string, line_no bigint, delivered_at timestamp_ntz, {cols}"


_ROWS_SCHEMA = _rows_schema()
