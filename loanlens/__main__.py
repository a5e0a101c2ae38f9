"""Run the jobs from the command line, e.g. under ``spark-submit``.

    python -m loanlens refresh --data /data/loans --as-of "2024-06-30 00:00:00"

Commands:

* ``split``    key the raw extract and write the four raw entity tables
* ``clean``    write cleaned customers, loans, repayments and the credit-history extracts
* ``publish``  publish the cleaned and de-duplicated tables in the catalog
* ``score``    publish, then score from the published tables and write the scores
* ``refresh``  the daily refresh: publish, score, register the consolidated view and
  materialise the snapshot for ``--as-of``
* ``ingest``   parse delivered CSV files into typed raw rows and a quarantine
* ``stream``   run the checkpointed file stream over everything that has arrived

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings come from ``spark-submit``; outputs go under the session's shared
checkpoint folder (see ``loanlens.sources.storage``). One ``--as-of`` time is
stamped on every row a run writes; it defaults to the time the run starts.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.points import CODED_POLICY
from loanlens.plans import jobs
from loanlens.plans.datasets import LoanData
from loanlens.plans.queries import database_for
from loanlens.sources import loan_files
from loanlens.sources.storage import job_root
from loanlens.sources.tables import read_loan_file_lines
from loanlens.streaming import loan_files as streams

COMMANDS = ("split", "clean", "publish", "score", "refresh", "ingest", "stream")


def run(spark: SparkSession, command: str, data_dir: str, as_of: str, database: str | None = None) -> DataFrame:
    """Run one command and return its report."""
    root = job_root(spark, data_dir)
    database = database or database_for(data_dir)
    data = LoanData.load(spark, data_dir, as_of=as_of)
    if command == "split":
        return jobs.split_raw_loans(data, root)
    if command == "clean":
        reports = [
            jobs.clean_customers(data, root).groupBy().count().selectExpr("'customers' AS table_name", "count AS row_count"),
            jobs.clean_loans(data, root).groupBy().count().selectExpr("'loans' AS table_name", "count AS row_count"),
            jobs.clean_repayments(data, root).groupBy().count().selectExpr("'repayments' AS table_name", "count AS row_count"),
            jobs.extract_defaulters(data, root).withColumnRenamed("extract", "table_name"),
        ]
        report = reports[0]
        for other in reports[1:]:
            report = report.unionByName(other)
        return report
    if command == "publish":
        return jobs.publish_tables(data, database, root)
    if command == "score":
        jobs.publish_tables(data, database, root)
        return jobs.score_loans(spark, database, root, CODED_POLICY).groupBy("loan_final_grade").count()
    if command == "refresh":
        jobs.publish_tables(data, database, root)
        jobs.score_loans(spark, database, root, CODED_POLICY)
        jobs.create_consolidated_view(spark, database)
        return jobs.refresh_snapshot(spark, database, root, as_of).groupBy("as_of").count()
    if command == "ingest":
        rows = loan_files.ingest_to(
            read_loan_file_lines(spark, data_dir), f"{root}/raw/loan_files", f"{root}/bad/loan_file_quarantine"
        )
        return rows.groupBy("file_name").count()
    if command == "stream":
        log = f"{root}/streams/loan_files/log"
        streams.run_loan_file_stream(
            spark, f"{data_dir}/loan_file_lines.parquet*", log, f"{root}/streams/loan_files/checkpoint"
        )
        return streams.delivery_counts(spark, log)
    raise ValueError(f"unknown command {command!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m loanlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument("--data", required=True, help="folder holding the input tables as Parquet")
    parser.add_argument("--as-of", default=None, help="load time stamped on written rows (default: now, UTC)")
    parser.add_argument("--database", default=None, help="catalog database for published tables")
    args = parser.parse_args(argv)
    as_of = args.as_of or datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    spark = SparkSession.builder.appName(f"loanlens-{args.command}").getOrCreate()
    report = run(spark, args.command, args.data, as_of, args.database)
    report.show(100, truncate=False)


if __name__ == "__main__":
    main()
