"""Data profiles: row counts per cleaning stage, distinct keys, NULLs, frequencies.

Counts that can share a scan are computed as conditional counts in one
aggregate (one pass, a single-row result), using the same predicates the
cleaning steps filter with, so a profile can never drift from the recipe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.values import has_values, is_numeric_zero, money
from loanlens.operators import cleaning
from loanlens.operators.cleaning import LOAN_REQUIRED, REPAYMENT_REQUIRED
from loanlens.operators.entities import split_customers


def stage_counts(counts: DataFrame, stages: list[str]) -> DataFrame:
    """Turn a one-row frame of counts into (stage, row_count) rows."""
    return counts.unpivot([], stages, "stage", "row_count")


def cleaning_row_counts(keyed: DataFrame) -> DataFrame:
    """Rows before and after each cleaning step and in each extract.

    Two jobs: one pass over the keyed raw rows counts every per-row step, and
    one aggregate counts the customer rows after whole-row de-duplication.
    """
    repayments_ok = has_values(keyed, REPAYMENT_REQUIRED)
    repaired_total = cleaning.repair_total_payment(
        money("total_pymnt"), money("total_rec_prncp"), money("total_rec_int"), money("total_rec_late_fee")
    )
    per_row = keyed.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(has_values(keyed, LOAN_REQUIRED)).alias("loans_complete"),
        F.count_if(repayments_ok).alias("repayments_complete"),
        F.count_if(repayments_ok & (repaired_total != 0)).alias("repayments_nonzero"),
        F.count_if(cleaning.is_delinquent()).alias("delinquencies"),
        F.count_if(cleaning.is_flagged()).alias("flagged_members"),
    ).select(
        "raw",
        F.col("raw").alias("customers_split"),
        F.col("raw").alias("loans_split"),
        "loans_complete",
        F.col("raw").alias("repayments_split"),
        "repayments_complete",
        "repayments_nonzero",
        "delinquencies",
        "flagged_members",
        F.col("raw").alias("record_details"),
    )
    customers = cleaning.customers_distinct(split_customers(keyed)).agg(
        F.count(F.lit(1)).alias("customers_distinct"),
        F.count_if(F.col("annual_income").isNotNull()).alias("customers_with_income"),
    ).select(
        "customers_distinct", "customers_with_income",
        F.col("customers_with_income").alias("customers_clean"),
    )
    return stage_counts(per_row, per_row.columns).unionByName(
        stage_counts(customers, customers.columns)
    )


def distinct_member_count(keys: DataFrame) -> DataFrame:
    """Exact distinct borrower keys and the number of rows."""
    return keys.agg(
        F.count_distinct("member_id").alias("members"),
        F.count(F.lit(1)).alias("loans"),
    )


def duplicate_member_keys(keys: DataFrame) -> DataFrame:
    """Keys on more than one raw row with their row counts, most frequent first."""
    return (
        keys.groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("total_count"))
        .where(F.col("total_count") > 1)
        .orderBy(F.col("total_count").desc(), F.col("member_id"))
    )


def distinct_row_count(customers_split: DataFrame) -> DataFrame:
    """All customer rows against distinct whole customer rows (NULLs compare equal).

    One scan and one aggregate: copies are combined map-side, then the row
    count is the sum of the copies and the distinct count the number of groups.
    """
    copies = customers_split.groupBy(*customers_split.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def _side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two one-row frames next to each other without a join."""
    left_cols, right_cols = left.columns, right.columns
    stacked = left.select(*left_cols, *[F.lit(None).cast("bigint").alias(c) for c in right_cols]).unionByName(
        right.select(*[F.lit(None).cast("bigint").alias(c) for c in left_cols], *right_cols)
    )
    return stacked.agg(*[F.max(c).alias(c) for c in left_cols + right_cols])


def value_frequency(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Rows per value of ``column`` (NULL its own group), most frequent first."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_first())
    )


def null_counts(customers_parsed: DataFrame, customers_clean: DataFrame, repayments_clean: DataFrame) -> DataFrame:
    """Missing tenure before and after the fill, and missing payment dates."""
    before = customers_parsed.agg(F.count_if(F.col("emp_length").isNull()).alias("emp_length_nulls"))
    after = customers_clean.agg(F.count_if(F.col("emp_length").isNull()).alias("emp_length_nulls_after"))
    dates = repayments_clean.agg(
        F.count_if(F.col("last_payment_date").isNull()).alias("last_payment_date_nulls"),
        F.count_if(F.col("next_payment_date").isNull()).alias("next_payment_date_nulls"),
    )
    return _side_by_side(_side_by_side(before, after), dates)


def mean_employment_length(customers_parsed: DataFrame) -> DataFrame:
    """Floored mean tenure over kept customers before the fill; NULL if none."""
    return customers_parsed.agg(F.floor(F.avg("emp_length")).cast("bigint").alias("mean_emp_length"))


def inconsistent_payments(repayments_split: DataFrame) -> DataFrame:
    """Complete repayment rows whose total is zero although principal was received."""
    return cleaning.repayments_complete(repayments_split).where(
        (F.col("total_pymnt") == 0) & (F.col("total_rec_prncp") != 0)
    )


def date_sentinel_counts(repayments_repaired: DataFrame) -> DataFrame:
    """Payment dates holding a numeric zero instead of a month, after zero totals are dropped."""
    return repayments_repaired.agg(
        F.count_if(is_numeric_zero("last_payment_date")).cast("bigint").alias("last_date_zero"),
        F.count_if(is_numeric_zero("next_payment_date")).cast("bigint").alias("next_date_zero"),
    )
