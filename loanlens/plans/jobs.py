"""Whole jobs: each reads its inputs, writes its outputs, and reports what it wrote.

Every job overwrites its own output folders, so rerunning it after a stop
(or an executor loss that failed the job) leaves exactly one complete copy.
Reports are read back from the written data, never from the plan that wrote
it, so they describe what is actually stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.keys import packed, packed_sql, unpacked, unpacked_sql
from loanlens.functions.points import CODED_POLICY, ScorePolicy
from loanlens.operators import entities, exclusion
from loanlens.operators.scoring import score_members, scoring_inputs
from loanlens.plans.datasets import LoanData
from loanlens.sources import catalog
from loanlens.sources.storage import (
    run_concurrently,
    write_csv,
    write_parquet,
    write_single_csv,
    write_table_with_csv_copy,
    write_tables,
    write_tables_with_csv_copies,
)

RAW_ENTITY_PATHS = {
    "customers": "raw/customers",
    "loans": "raw/loans",
    "repayments": "raw/repayments",
    "defaulters": "raw/defaulters",
}

PUBLISHED_TABLES = [
    "customers", "loans", "loans_repayments", "loans_defaulters_delinq",
    "loans_defaulters_detail_rec_enq", "customers_new", "loans_defaulters_delinq_new",
    "loans_defaulters_detail_rec_enq_new",
]
EXCLUSION_TABLE = "excluded_members"
CONSOLIDATED_VIEW = "consolidated_loans"
SNAPSHOT_TABLE = "consolidated_loans_snapshot"


def _counts(spark: SparkSession, label: str, paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    result = None
    for name, path in paths.items():
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", "true")
        part = reader.load(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(label), "row_count"
        )
        result = part if result is None else result.unionByName(part)
    return result


def split_raw_loans(data: LoanData, root: str) -> DataFrame:
    """Key the raw extract and write the four raw entity tables.

    Each entity is a projection of the same keyed scan; Parquet's column
    pruning means each write reads only the raw columns its entity holds.
    """
    frames = {entity: split(data.keyed) for entity, split in entities.ENTITY_SPLITS.items()}
    paths = {entity: f"{root}/{RAW_ENTITY_PATHS[entity]}" for entity in frames}
    write_tables(frames, paths)
    return _counts(data.spark, "entity", paths)


def write_clean_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write a cleaned table as Parquet plus a headed CSV copy; return the stored rows."""
    path = f"{root}/cleaned/{name}"
    write_table_with_csv_copy(df, path)
    return df.sparkSession.read.parquet(path)


def clean_customers(data: LoanData, root: str) -> DataFrame:
    """Write cleaned customers (Parquet and CSV copy); return the stored rows."""
    return write_clean_table(data.customers, root, "customers")


def clean_loans(data: LoanData, root: str) -> DataFrame:
    """Write cleaned loans (Parquet and CSV copy); return the stored rows."""
    return write_clean_table(data.loans, root, "loans")


def clean_repayments(data: LoanData, root: str) -> DataFrame:
    """Write cleaned repayments (Parquet and CSV copy); return the stored rows."""
    return write_clean_table(data.repayments, root, "repayments")


def extract_defaulters(data: LoanData, root: str) -> DataFrame:
    """Write the delinquencies, flagged members and record details extracts."""
    extracts = {
        "delinquencies": data.delinquencies,
        "flagged_members": data.flagged,
        "record_details": data.details,
    }
    paths = {name: f"{root}/cleaned/{name}" for name in extracts}
    write_tables_with_csv_copies(extracts, paths)
    return _counts(data.spark, "extract", paths)


def write_repeated_members(data: LoanData, root: str) -> DataFrame:
    """Write the ambiguous borrower keys as a headed CSV to the bad-data folder."""
    path = f"{root}/bad/repeated_members"
    write_csv(data.repeated, path)
    return data.spark.read.option("header", "true").schema("member_id string").csv(path)


def dedupe_members(data: LoanData, root: str) -> DataFrame:
    """Write the one-row-per-borrower tables and report their row counts.

    The exclusion list is written first and the three tables are then made
    from the stored list, so it is computed once rather than once per table.
    """
    spark = data.spark
    list_path = f"{root}/cleaned/excluded_members"
    write_parquet(data.excluded, list_path)
    excluded = spark.read.parquet(list_path)
    frames = exclusion.dedupe_members(
        data.customers, data.delinquencies, data.details, excluded
    )
    paths = {name: f"{root}/cleaned/{name}" for name in frames}
    write_tables(frames, paths)
    return _counts(spark, "table_name", paths)


def export_single_csv(data: LoanData, root: str) -> DataFrame:
    """Write each raw entity as exactly one headed CSV file for downstream tools."""
    spark = data.spark
    paths = {entity: f"{root}/export/{entity}" for entity in entities.ENTITY_SPLITS}
    counts = {}

    def export(entity: str) -> None:
        counts[entity] = write_single_csv(entities.ENTITY_SPLITS[entity](data.keyed), paths[entity])

    run_concurrently([lambda entity=entity: export(entity) for entity in paths])
    rows = [(entity, len(spark.read.text(path).inputFiles()), counts[entity]) for entity, path in paths.items()]
    return spark.createDataFrame(rows, "entity string, files int, row_count bigint")


def publish_tables(data: LoanData, database: str, root: str) -> DataFrame:
    """Publish the cleaned and de-duplicated tables, and the exclusion list, as
    permanent catalog tables; report the row count of each of the eight tables.

    The work runs in two waves of concurrent writes. The first writes the five
    cleaned tables and the exclusion list, each computed once from the raw
    extract. The second makes the three one-row-per-borrower tables from the
    stored tables and list, so no step recomputes another's plan and a failure
    repeats only the wave it hit. Only when both waves are written do all
    names switch to the new run, together.
    """
    spark = data.spark
    version = catalog.new_version()
    base = f"{root}/published"
    schemas = {}

    def store(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        paths = {name: f"{base}/{name}/run={version}" for name in frames}
        write_tables(frames, paths)
        schemas.update((name, df.schema) for name, df in frames.items())
        return {name: spark.read.schema(schemas[name]).parquet(path) for name, path in paths.items()}

    stored = store({
        "customers": data.customers,
        "loans": data.loans,
        "loans_repayments": data.repayments,
        "loans_defaulters_delinq": data.delinquencies,
        "loans_defaulters_detail_rec_enq": data.details,
        EXCLUSION_TABLE: data.excluded,
    })
    deduped = exclusion.dedupe_members(
        stored["customers"], stored["loans_defaulters_delinq"], stored["loans_defaulters_detail_rec_enq"],
        stored[EXCLUSION_TABLE],
    )
    store({
        "customers_new": deduped["customers_new"],
        "loans_defaulters_delinq_new": deduped["delinquencies_new"],
        "loans_defaulters_detail_rec_enq_new": deduped["record_details_new"],
    })
    catalog.switch_run(spark, database, base, version, schemas)
    return catalog.table_row_counts(spark, database, PUBLISHED_TABLES, version)


def consolidated_view_sql(database: str) -> str:
    """The consolidated view over published tables: one row per kept cleaned loan.

    A kept borrower has one loan. Grouping loans by borrower first, and keeping
    groups of one, combines a hot key before the shuffle, so the joins by
    borrower key see none. Those joins come first and on packed keys, so loans move
    once to be grouped and once more to meet their repayments.
    """
    db = catalog.quote_name(database)
    key = packed_sql("member_id")
    return f"""
        SELECT l.loan_id, {unpacked_sql('l.borrower')} AS member_id, l.funded_amount, l.loan_status, l.loan_purpose,
               r.total_payment_received, r.last_payment_amount,
               c.annual_income, c.address_state, c.grade, c.sub_grade,
               d.delinq_2yrs, e.pub_rec, e.inq_last_6mths
        FROM (
            SELECT {key} AS borrower, any_value(loan_id) AS loan_id, any_value(funded_amount) AS funded_amount,
                   any_value(loan_status) AS loan_status, any_value(loan_purpose) AS loan_purpose
            FROM {db}.loans
            GROUP BY {key}
            HAVING count(*) = 1
        ) l
        LEFT ANTI JOIN (SELECT {key} AS borrower FROM {db}.{EXCLUSION_TABLE}) x ON l.borrower = x.borrower
        LEFT JOIN (SELECT *, {key} AS borrower FROM {db}.customers_new) c ON l.borrower = c.borrower
        LEFT JOIN (SELECT *, {key} AS borrower FROM {db}.loans_defaulters_delinq_new) d ON l.borrower = d.borrower
        LEFT JOIN (SELECT *, {key} AS borrower FROM {db}.loans_defaulters_detail_rec_enq_new) e
            ON l.borrower = e.borrower
        LEFT JOIN {db}.loans_repayments r ON l.loan_id = r.loan_id
    """


def create_consolidated_view(spark: SparkSession, database: str) -> DataFrame:
    """Register the consolidated view permanently and return it."""
    catalog.create_view(spark, database, CONSOLIDATED_VIEW, consolidated_view_sql(database))
    return spark.table(f"{database}.{CONSOLIDATED_VIEW}")


def refresh_snapshot(spark: SparkSession, database: str, root: str, as_of: str) -> DataFrame:
    """Materialize the consolidated view as a snapshot table stamped with ``as_of``.

    Every run writes the view's present rows to a folder of its own and only
    then switches the table to it. Readers keep the previous snapshot, whose
    files stay untouched, until the new one is whole; running again with the
    same ``as_of`` replaces the rows and never adds to them.
    """
    tag = "".join(ch for ch in as_of if ch.isalnum())
    path = f"{root}/snapshots/{SNAPSHOT_TABLE}/{tag}/{catalog.new_version()}"
    view = spark.table(f"{database}.{CONSOLIDATED_VIEW}")
    write_parquet(view.withColumn("as_of", F.lit(as_of).cast("timestamp")), path)
    catalog.point_table_at(spark, database, SNAPSHOT_TABLE, path)
    return spark.table(f"{database}.{SNAPSHOT_TABLE}")


def current_location(spark: SparkSession, database: str, table: str) -> str | None:
    """Where a catalog table's data lives, or None if there is no such table."""
    if not spark.catalog.tableExists(f"{database}.{table}"):
        return None
    info = spark.sql(
        f"DESCRIBE TABLE EXTENDED {catalog.quote_name(database)}.{catalog.quote_name(table)}"
    ).where(F.col("col_name") == "Location").select("data_type").collect()
    return info[0][0].rstrip("/") if info else None


def score_loans(spark: SparkSession, database: str, root: str, policy: ScorePolicy | None = None) -> DataFrame:
    """Score borrowers from the published tables and write the processed scores.

    Reads the published cleaned tables and the published exclusion list, all of
    one run, so the scoring job depends only on what the cleaning jobs stored.
    """
    policy = policy or CODED_POLICY
    run = catalog.current_run(spark, database)

    def published(name: str) -> DataFrame:
        table = catalog.table_of_run(spark, database, name, run)
        return table.withColumn("member_id", packed("member_id")) if "member_id" in table.columns else table

    inputs = scoring_inputs(
        exclusion.single_rows(published("loans")), published("loans_repayments"),
        published("loans_defaulters_delinq_new"), published("loans_defaulters_detail_rec_enq_new"),
        published("customers_new"), published(EXCLUSION_TABLE),
    )
    scores = score_members(inputs, policy).withColumn("member_id", unpacked("member_id"))
    path = f"{root}/processed/loan_score_{policy.policy_name}"
    write_parquet(scores, path)
    return spark.read.parquet(path)
