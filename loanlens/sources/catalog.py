"""Publishing tables and views in the session catalog.

Published data is never rewritten in place. Each published name is a view on a
table partitioned by run, and shows the run that the one-row table
``current_run`` names. A publish writes all its tables as partitions of a new run
and then moves ``current_run``, one change that switches every name together:
readers see the previous run or the new one, never a mix. The latest ``KEPT_RUNS``
runs stay listed for readers still using them; the catalog forgets older ones, whose
files the storage's own retention can then remove.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.sources.storage import run_concurrently, write_parquet

CURRENT_RUN = "current_run"
RUNS = "_runs"
KEPT_RUNS = 7


def quote_name(name: str) -> str:
    """A catalog identifier, back-quoted, after checking it is a plain name."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the database if it does not exist yet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}")


def new_version() -> str:
    """A fresh, sortable version name for one publish run."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"v{now}_{uuid.uuid4().hex[:8]}"


def point_table_at(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Create the external Parquet table, or move an existing one to ``path``."""
    full = f"{quote_name(database)}.{quote_name(table)}"
    if spark.catalog.tableExists(f"{database}.{table}"):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {full}")
    else:
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")


def replace_table(df: DataFrame, database: str, table: str, folder: str) -> DataFrame:
    """Write ``df`` to a new folder within ``folder`` and move the catalog table to it once it is whole."""
    spark = df.sparkSession
    path = f"{folder}/{new_version()}"
    write_parquet(df, path)
    ensure_database(spark, database)
    point_table_at(spark, database, table, path)
    return spark.table(f"{database}.{table}")


def switch_run(spark: SparkSession, database: str, root: str, run: str, schemas: dict[str, StructType]) -> None:
    """Publish the tables stored in ``root/<name>/run=<run>`` under their names, all at once.

    Until ``current_run`` moves, every name shows the previous run. The views are
    made after the first move, so that no name ever shows an empty table.
    """
    ensure_database(spark, database)
    db = quote_name(database)

    def add_run(name: str) -> None:
        runs = f"{db}.{quote_name(name + RUNS)}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {runs} ({schemas[name].toDDL()}, run STRING) "
                  f"USING parquet PARTITIONED BY (run) LOCATION '{root}/{name}'")
        spark.sql(f"ALTER TABLE {runs} ADD PARTITION (run = '{run}') LOCATION '{root}/{name}/run={run}'")

    def show(name: str) -> None:
        runs = f"{db}.{quote_name(name + RUNS)}"
        if not spark.catalog.tableExists(f"{database}.{name}"):
            shown = ", ".join(f"`{column}`" for column in schemas[name].names)
            create_view(spark, database, name, f"SELECT {shown} FROM {runs} "
                                               f"WHERE run = (SELECT max(run) FROM {db}.{CURRENT_RUN})")
        listed = sorted(row[0].removeprefix("run=") for row in spark.sql(f"SHOW PARTITIONS {runs}").collect())
        old = [f"PARTITION (run = '{other}')" for other in listed[:-KEPT_RUNS] if other != run]
        if old:
            spark.sql(f"ALTER TABLE {runs} DROP IF EXISTS {', '.join(old)}")

    run_concurrently([lambda name=name: add_run(name) for name in schemas])
    marker = f"{root}/{CURRENT_RUN}/{run}"
    spark.range(1).select(F.lit(run).alias("run")).write.parquet(marker)
    point_table_at(spark, database, CURRENT_RUN, marker)
    run_concurrently([lambda name=name: show(name) for name in schemas])


def current_run(spark: SparkSession, database: str) -> str:
    """The run that the published names show."""
    return spark.table(f"{database}.{CURRENT_RUN}").first()["run"]


def table_of_run(spark: SparkSession, database: str, name: str, run: str) -> DataFrame:
    """A published table as of ``run``, for jobs that read several tables one after another."""
    return spark.table(f"{database}.{name}{RUNS}").where(F.col("run") == run).drop("run")


def create_view(spark: SparkSession, database: str, view: str, sql_body: str) -> None:
    """Create or replace a permanent view over catalog tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote_name(database)}.{quote_name(view)} AS {sql_body}")


def table_row_counts(spark: SparkSession, database: str, names: list[str], run: str) -> DataFrame:
    """(table_name, row_count) of the tables published as ``run``, read back from the catalog."""
    result = None
    for name in names:
        part = table_of_run(spark, database, name, run).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        result = part if result is None else result.unionByName(part)
    return result
