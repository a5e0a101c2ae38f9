"""Readers for the input tables, with declared schemas (no inference pass)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanlens.schemas import (
    CREDIT_REPORTS_DDL,
    LOAN_FILE_LINES_DDL,
    LOAN_UPDATES_DDL,
    MEMBER_EXCLUSIONS_DDL,
    RAW_LOAN_DDL,
    SCORE_POLICIES_DDL,
)


def table_path(data_dir: str, name: str) -> str:
    """Where an input table lives in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_loan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide raw extract of accepted loans, one row per loan listing."""
    return spark.read.schema(RAW_LOAN_DDL).parquet(table_path(data_dir, "loan_records"))


def read_loan_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV loan files, one row per text line."""
    return spark.read.schema(LOAN_FILE_LINES_DDL).parquet(table_path(data_dir, "loan_file_lines"))


def read_loan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Servicing updates: what became of open loans, one row per loan and moment."""
    return spark.read.schema(LOAN_UPDATES_DDL).parquet(table_path(data_dir, "loan_updates"))


def read_credit_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit reports from the time of application."""
    return spark.read.schema(CREDIT_REPORTS_DDL).parquet(table_path(data_dir, "credit_reports"))


def read_member_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The caller's list of borrower keys to leave out of scoring."""
    return spark.read.schema(MEMBER_EXCLUSIONS_DDL).parquet(table_path(data_dir, "member_exclusions"))


def read_score_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scoring policies: point levels, weights and grade cut-offs."""
    return spark.read.schema(SCORE_POLICIES_DDL).parquet(table_path(data_dir, "score_policies"))
