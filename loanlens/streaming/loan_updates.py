"""Every loan's current state and alerts, kept up to date as servicing updates stream in.

Each micro-batch is reduced to what its readers need (by default the latest update of
each of its loans) and written to a ``batch=N`` folder of its own; a replayed micro-batch overwrites
exactly that folder. Readers reduce all batches together in the same way, so neither
the order of arrival nor a restart changes what they see.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.servicing import latest_updates, status_alerts
from loanlens.schemas import LOAN_UPDATES_DDL


def write_micro_batch(log_path: str, reduce: Callable[[DataFrame], DataFrame] = latest_updates):
    """A ``foreachBatch`` function storing what ``reduce`` leaves of one micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")

    return write


def run_loan_update_stream(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           reduce: Callable[[DataFrame], DataFrame] = latest_updates) -> None:
    """Process every file available at ``source`` that ``checkpoint`` does not know yet, and stop."""
    reader = spark.readStream.schema(LOAN_UPDATES_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source).writeStream.foreachBatch(write_micro_batch(log_path, reduce))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_states(spark: SparkSession, log_path: str) -> DataFrame:
    """The latest update of every loan seen so far."""
    return latest_updates(spark.read.schema(LOAN_UPDATES_DDL).parquet(f"{log_path}/batch=*"))


def current_alerts(spark: SparkSession, log_path: str) -> DataFrame:
    """The alerts that hold after all updates so far; ``log_path`` holds what ``status_entries`` leaves of them.

    A late update that disproves an alert thus withdraws it.
    """
    entries = spark.read.schema("loan_id string, updated_at timestamp_ntz, update_id bigint, loan_status string")
    return status_alerts(entries.parquet(f"{log_path}/batch=*"))
