"""The daily refresh: an up-to-date extract, its scores, and comparisons between runs.

A run at an ``as_of`` time sees what had arrived by then: the raw extract, the
delivered loan files, the servicing updates and the caller's exclusion entries.
The up-to-date extract is stored first, as rows and the latest states of their loans,
so that scoring looks up states for only the columns it needs and repeats no parsing.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.keys import packed, unpacked
from loanlens.operators import entities, reports, servicing
from loanlens.plans.datasets import DEFAULT_AS_OF, LoanData
from loanlens.schemas import RAW_LOAN_DDL, RAW_LOAN_NAMES
from loanlens.sources import catalog, loan_files
from loanlens.sources.storage import run_concurrently, write_parquet
from loanlens.sources.tables import (
    read_loan_file_lines,
    read_loan_records,
    read_loan_updates,
    read_member_exclusions,
)


@dataclass(frozen=True)
class Arrivals:
    """Everything a refresh reads."""

    records: DataFrame
    lines: DataFrame
    updates: DataFrame
    exclusions: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Arrivals:
        return cls(read_loan_records(spark, data_dir), read_loan_file_lines(spark, data_dir),
                   read_loan_updates(spark, data_dir), read_member_exclusions(spark, data_dir))

    def by(self, as_of: str) -> Arrivals:
        """What had arrived at ``as_of``. The raw extract has no arrival time and counts whole."""
        moment = F.lit(as_of).cast("timestamp_ntz")
        return replace(
            self, lines=self.lines.where(F.col("delivered_at") <= moment),
            updates=self.updates.where(F.col("updated_at") <= moment),
            exclusions=self.exclusions.where(F.col("listed_at") <= moment),
        )


def listed_rows(arrivals: Arrivals) -> tuple[DataFrame, DataFrame]:
    """The raw rows with those of delivered files, and the malformed lines."""
    delivered, malformed = loan_files.ingest(arrivals.lines)
    return arrivals.records.select(*RAW_LOAN_NAMES).unionByName(delivered.select(*RAW_LOAN_NAMES)), malformed


def current_rows(arrivals: Arrivals) -> tuple[DataFrame, DataFrame]:
    """The raw rows with those of delivered files and the loans' latest states, and the malformed lines."""
    rows, malformed = listed_rows(arrivals)
    return servicing.apply_updates(rows, servicing.latest_updates(arrivals.updates)), malformed


def store_extract(arrivals: Arrivals, root: str, as_of: str = DEFAULT_AS_OF) -> LoanData:
    """Write the up-to-date extract and the malformed lines, each to a new folder; return its tables.

    Whole rows are stored as they came, beside the latest state of every loan, so they need not be moved to meet.
    """
    run = catalog.new_version()
    path, states_path = f"{root}/raw/current_loans/{run}", f"{root}/raw/current_states/{run}"
    rows, malformed = listed_rows(arrivals)
    states = servicing.latest_updates(arrivals.updates).select("loan_id", *servicing.UPDATED_COLUMNS)
    run_concurrently([
        lambda: write_parquet(rows, path),
        lambda: write_parquet(states, states_path),
        lambda: write_parquet(malformed, f"{root}/bad/current_loans_quarantine/{run}"),
    ])
    spark = rows.sparkSession
    return LoanData(spark.read.schema(RAW_LOAN_DDL).parquet(path), arrivals.exclusions, as_of,
                    spark.read.schema(states.schema).parquet(states_path))


def refresh_scores(arrivals: Arrivals, database: str, root: str, as_of: str) -> DataFrame:
    """Score every borrower as of a time and publish the scores as that time's own table.

    Scores of other times stay. A rerun writes to a new folder and then moves the
    table to it, so readers see the earlier run until the new one is whole.
    """
    scores = store_extract(arrivals.by(as_of), root, as_of).scores()
    return _keep_run(scores.withColumn("as_of", F.lit(as_of).cast("timestamp")), database, root, as_of)


def _run_table(as_of: str) -> str:
    return f"loan_scores_{datetime.fromisoformat(as_of):%Y%m%d%H%M%S}"


def _keep_run(scores: DataFrame, database: str, root: str, as_of: str) -> DataFrame:
    table = _run_table(as_of)
    return catalog.replace_table(scores, database, table, f"{root}/processed/score_runs/{table}")


def refresh_scores_changed(arrivals: Arrivals, database: str, root: str, previous: str, as_of: str) -> DataFrame:
    """The scores as of a time, made from the previous run by rescoring only the borrowers touched since.

    Touched are borrowers with a row in a file delivered since, before or after that delivery,
    with a loan id of such a row or of an update, and those listed for exclusion. All else
    that scoring reads of a borrower is as it was, so the other rows are taken over. Only the
    touched borrowers' rows, and rows that share their loan ids, are scored. ``rescored`` tells
    which rows are new. The result is kept as the run of ``as_of``; a missing previous run is
    made first.
    """
    spark = arrivals.records.sparkSession
    if not spark.catalog.tableExists(f"{database}.{_run_table(previous)}"):
        refresh_scores(arrivals, database, root, previous)
    earlier = spark.table(f"{database}.{_run_table(previous)}")
    if datetime.fromisoformat(previous) == datetime.fromisoformat(as_of):
        return earlier.withColumn("rescored", F.lit(False))

    now, since = arrivals.by(as_of), F.lit(previous).cast("timestamp_ntz")
    files = now.lines.where(F.col("delivered_at") > since).select("file_name").distinct()

    def delivered(lines: DataFrame) -> DataFrame:
        return loan_files.ingest(lines)[0].select(*RAW_LOAN_NAMES)

    redelivered = [delivered(a.lines.join(files, "file_name", "left_semi")) for a in (arrivals.by(previous), now)]
    short = packed("member_id").alias("member_id")
    moved = entities.with_member_key(redelivered[0].union(redelivered[1])).select("id", short)
    updated = now.updates.where(F.col("updated_at") > since).select(F.col("loan_id").alias("id"))
    rows = entities.with_member_key(now.records.select(*RAW_LOAN_NAMES).union(delivered(now.lines)))
    folder = f"{root}/processed/touched/{catalog.new_version()}"

    def kept(df: DataFrame, name: str) -> DataFrame:
        write_parquet(df, f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    keys = kept(rows.select("id", short), "keys")
    ids = moved.select("id").union(updated)
    listed = now.exclusions.where(F.col("listed_at") > since).select(short)
    members = kept(moved.select("member_id").union(listed).union(
        keys.join(ids, "id", "left_semi").select("member_id")).where("member_id is not null").distinct(), "members")
    # Payments are joined by loan id, so rows of others that share one are needed too.
    shared = keys.join(members, "member_id", "left_semi").select("id")
    needed = rows.join(shared, "id", "left_semi").select(*RAW_LOAN_NAMES)
    current = kept(servicing.apply_updates(needed, servicing.latest_updates(now.updates)), "rows")
    rescored = LoanData(current, now.exclusions, as_of).scores().withColumn("member_id", short).join(
        members, "member_id", "left_semi")
    scores = rescored.withColumn("rescored", F.lit(True)).unionByName(
        earlier.drop("as_of").withColumn("member_id", short).join(members, "member_id", "left_anti")
        .withColumn("rescored", F.lit(False))).withColumn("member_id", unpacked("member_id"))
    stamped = kept(
        scores.select(*earlier.columns[:-1], F.lit(as_of).cast("timestamp").alias("as_of"), "rescored"), "scores")
    _keep_run(stamped.drop("rescored"), database, root, as_of)
    return stamped


def score_backtest(arrivals: Arrivals, root: str, as_of: str) -> DataFrame:
    """Per final grade at ``as_of``: borrowers whose loan was open then, and how many were charged off later."""
    scored = store_extract(arrivals.by(as_of), root, as_of).scored_listings()
    return reports.score_backtest(scored, servicing.latest_updates(arrivals.updates))


def late_delivery_impact(arrivals: Arrivals, root: str) -> DataFrame:
    """Rows of late and re-delivered files, with their borrower's grade with and without those files."""
    files = reports.late_file_deliveries(arrivals.lines).select(
        "file_name", F.coalesce("late", F.lit(False)).alias("late"), (F.col("deliveries") > 1).alias("redelivered"),
    ).where(F.col("late") | F.col("redelivered"))
    others = arrivals.lines.join(files, on="file_name", how="left_anti")
    graded = {
        "grade_with": store_extract(arrivals, root),
        "grade_without": store_extract(replace(arrivals, lines=others), root),
    }
    delivered, _ = loan_files.ingest(arrivals.lines.join(files, on="file_name", how="left_semi"))
    rows = entities.with_member_key(delivered).select("file_name", "line_no", F.col("id").alias("loan_id"), "member_id")
    rows = rows.join(files, on="file_name")
    for name, data in graded.items():
        grades = reports.lowest_scores(data.scores()).select("member_id", F.col("loan_final_grade").alias(name))
        rows = rows.join(grades, on="member_id", how="left")
    return rows.select("file_name", "line_no", "loan_id", "member_id", "late", "redelivered", *graded)
