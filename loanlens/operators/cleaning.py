"""Cleaning recipes for the four entities and the credit-history extracts.

Each recipe is a chain of narrow ``DataFrame -> DataFrame`` steps. The only
wide steps are the whole-row de-duplication of customers (a hash aggregate
that combines copies map-side before the shuffle) and the one-value tenure
statistic, which runs as a scalar subquery rather than a driver round trip or
a cross join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.keys import packed, unpacked
from loanlens.functions.values import (
    above_zero,
    col,
    digits_to_int,
    has_values,
    is_numeric_zero,
    money,
    normalize_state,
    term_years,
    truncated_count,
)
from loanlens.schemas import (
    CLEAN_CUSTOMER_COLUMNS,
    CLEAN_LOAN_COLUMNS,
    CLEAN_REPAYMENT_COLUMNS,
    MONEY_TEXT,
)

# Loan purposes kept as they are (exact, case-sensitive); any other becomes 'Other'.
KNOWN_PURPOSES = [
    "debt_consolidation", "credit_card", "home_improvement", "other",
    "major_purchase", "medical", "small_business", "car", "vacation", "moving",
    "house", "wedding", "renewable_energy", "educational",
]
OTHER_PURPOSE = "Other"

LOAN_REQUIRED = [
    "loan_amnt", "funded_amnt", "term", "int_rate", "installment", "issue_d",
    "loan_status", "purpose",
]
REPAYMENT_REQUIRED = [
    "total_rec_prncp", "total_rec_int", "total_rec_late_fee", "total_pymnt",
    "last_pymnt_amnt",
]


def stamp(as_of: datetime | str | Column) -> Column:
    """One load time for a whole run, as a timestamp literal."""
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    if isinstance(as_of, datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(as_of).cast("timestamp")


# --- customers -------------------------------------------------------------

def customers_typed(customers_split: DataFrame) -> DataFrame:
    """Money as decimal(18,2) and the cleaned column names."""
    return customers_split.select(
        "member_id", "emp_title", "emp_length", "home_ownership",
        money("annual_inc").alias("annual_income"),
        F.col("addr_state").alias("address_state"),
        F.col("zip_code").alias("address_zipcode"),
        F.col("country").alias("address_country"),
        "grade", "sub_grade", "verification_status",
        money("tot_hi_cred_lim").alias("total_high_credit_limit"),
        "application_type",
        money("annual_inc_joint").alias("join_annual_income"),
        "verification_status_joint",
    )


def customers_distinct(customers_split: DataFrame) -> DataFrame:
    """One row per distinct whole (typed, renamed) customer row."""
    rows = customers_typed(customers_split).withColumn("member_id", packed("member_id"))
    return rows.distinct().withColumn("member_id", unpacked("member_id"))


def customers_with_income(customers_split: DataFrame) -> DataFrame:
    """Distinct customer rows that state an income."""
    return customers_distinct(customers_split).where(F.col("annual_income").isNotNull())


def customers_parsed(customers_split: DataFrame) -> DataFrame:
    """Kept customers with tenure parsed to whole years, before any fill."""
    return customers_with_income(customers_split).withColumn(
        "emp_length", digits_to_int("emp_length")
    )


def fill_with_floor_statistic(df: DataFrame, column: str, statistic: str,
                              source: DataFrame | None = None) -> DataFrame:
    """Fill NULLs of an int column with the floor of its mean or exact median.

    The statistic is taken over ``source`` (by default ``df`` itself) as a
    one-row aggregate used as a scalar subquery, so it is computed on the
    executors and never leaves the plan. If every value is NULL the statistic
    is NULL and the column stays NULL.
    """
    if statistic == "mean":
        agg = F.avg(column)
    elif statistic == "median":
        agg = F.percentile(F.col(column), F.lit(0.5))
    else:
        raise ValueError(f"unknown statistic {statistic!r}")
    value = (df if source is None else source).agg(F.floor(agg).cast("int")).scalar()
    return df.withColumn(column, F.coalesce(F.col(column), value))


def clean_customers(customers_split: DataFrame, as_of, fill: str = "mean",
                    fill_from: DataFrame | None = None, rows_are_distinct: bool = False) -> DataFrame:
    """Rename, de-duplicate, require income, parse tenure, fill it, fix states, stamp.

    ``fill_from`` gives the parsed customers the tenure statistic is taken
    over, when ``customers_split`` holds only some of them. With
    ``rows_are_distinct`` the caller vouches that no two rows are equal, and
    the de-duplication (a full shuffle) is skipped.
    """
    if rows_are_distinct:
        parsed = customers_typed(customers_split).where(F.col("annual_income").isNotNull()).withColumn(
            "emp_length", digits_to_int("emp_length")
        )
    else:
        parsed = customers_parsed(customers_split)
    filled = fill_with_floor_statistic(parsed, "emp_length", fill, fill_from)
    return filled.select(
        *[
            normalize_state("address_state").alias("address_state") if c == "address_state"
            else stamp(as_of).alias("ingest_date") if c == "ingest_date"
            else F.col(c)
            for c in CLEAN_CUSTOMER_COLUMNS
        ]
    )


# --- loans -----------------------------------------------------------------

def loans_complete(loans_split: DataFrame) -> DataFrame:
    """Loans with every required term present (not NULL, not NaN)."""
    return loans_split.where(has_values(loans_split, LOAN_REQUIRED))


def normalize_purpose(c: str | Column) -> Column:
    """A known purpose as it is (exact match); any other purpose becomes 'Other'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(*KNOWN_PURPOSES), c).otherwise(F.lit(OTHER_PURPOSE))


def clean_loans(loans_split: DataFrame, as_of) -> DataFrame:
    """Drop incomplete loans, term in years, unknown purposes to 'Other', stamp."""
    kept = loans_complete(loans_split)
    out = kept.select(
        "loan_id", "member_id",
        money("loan_amnt").alias("loan_amount"),
        money("funded_amnt").alias("funded_amount"),
        term_years("term").alias("loan_term_years"),
        money("int_rate").alias("interest_rate"),
        money("installment").alias("monthly_installment"),
        F.col("issue_d").alias("issue_date"),
        "loan_status",
        normalize_purpose("purpose").alias("loan_purpose"),
        F.col("title").alias("loan_title"),
        stamp(as_of).alias("ingest_date"),
    )
    return out.select(*CLEAN_LOAN_COLUMNS)


# --- repayments ------------------------------------------------------------

def repayments_complete(repayments_split: DataFrame) -> DataFrame:
    """Repayments with all five amounts present (not NULL, not NaN)."""
    return repayments_split.where(has_values(repayments_split, REPAYMENT_REQUIRED))


def repair_total_payment(total, principal, interest, fee) -> Column:
    """A zero total with principal received becomes principal + interest + fee."""
    total, principal, interest, fee = (col(c) for c in (total, principal, interest, fee))
    repaired = (principal + interest + fee).cast(MONEY_TEXT)
    return F.when((total == 0) & (principal != 0), repaired).otherwise(total)


def repayments_repaired(repayments_split: DataFrame) -> DataFrame:
    """Complete repayments, typed and renamed, zero totals repaired, zero totals dropped.

    Payment dates are still raw text here.
    """
    typed = repayments_complete(repayments_split).select(
        "loan_id",
        money("total_rec_prncp").alias("total_principal_received"),
        money("total_rec_int").alias("total_interest_received"),
        money("total_rec_late_fee").alias("total_late_fee_received"),
        money("total_pymnt").alias("total_payment_received"),
        money("last_pymnt_amnt").alias("last_payment_amount"),
        F.col("last_pymnt_d").alias("last_payment_date"),
        F.col("next_pymnt_d").alias("next_payment_date"),
    )
    repaired = typed.withColumn(
        "total_payment_received",
        repair_total_payment(
            "total_payment_received", "total_principal_received",
            "total_interest_received", "total_late_fee_received",
        ),
    )
    return repaired.where(F.col("total_payment_received") != 0)


def payment_amounts(rows: DataFrame) -> list[Column]:
    """``last_payment_amount`` and ``total_payment_received`` of raw rows as ``repayments_repaired`` gives them.

    The total is NULL where that drops the row, and never otherwise.
    """
    principal, interest, fee, total, last = (money(name) for name in REPAYMENT_REQUIRED)
    repaired = repair_total_payment(total, principal, interest, fee)
    kept = has_values(rows, REPAYMENT_REQUIRED) & (repaired != 0)
    return [F.when(kept, last).alias("last_payment_amount"), F.when(kept, repaired).alias("total_payment_received")]


def null_date_sentinel(c: str) -> Column:
    """A payment date that reads as numeric zero ('0', '0.0') becomes NULL."""
    return F.when(is_numeric_zero(c), F.lit(None).cast("string")).otherwise(F.col(c))


def clean_repayments(repayments_split: DataFrame, as_of) -> DataFrame:
    """Drop incomplete rows, repair zero totals, drop zero payments, NULL date sentinels, stamp."""
    repaired = repayments_repaired(repayments_split)
    out = repaired.select(
        "loan_id", "total_principal_received", "total_interest_received",
        "total_late_fee_received", "total_payment_received", "last_payment_amount",
        null_date_sentinel("last_payment_date").alias("last_payment_date"),
        null_date_sentinel("next_payment_date").alias("next_payment_date"),
        stamp(as_of).alias("ingest_date"),
    )
    return out.select(*CLEAN_REPAYMENT_COLUMNS)


# --- credit history --------------------------------------------------------

def is_delinquent() -> Column:
    """A recent delinquency (count truncated, missing as 0) or months-since above zero."""
    return (truncated_count("delinq_2yrs", True) > 0) | above_zero("mths_since_last_delinq")


def is_flagged() -> Column:
    """Any public record, bankruptcy or recent enquiry above zero, on the raw numbers."""
    return above_zero("pub_rec") | above_zero("pub_rec_bankruptcies") | above_zero("inq_last_6mths")


def delinquent_members(defaulters_split: DataFrame) -> DataFrame:
    """Defaulter rows with a delinquency, counts as int; not de-duplicated."""
    return defaulters_split.where(is_delinquent()).select(
        "member_id",
        truncated_count("delinq_2yrs", True).alias("delinq_2yrs"),
        money("delinq_amnt").alias("delinq_amnt"),
        truncated_count("mths_since_last_delinq", False).alias("mths_since_last_delinq"),
    )


def flagged_members(defaulters_split: DataFrame) -> DataFrame:
    """Borrower key of every defaulter row with a record, bankruptcy or enquiry."""
    return defaulters_split.where(is_flagged()).select("member_id")


def record_details(defaulters_split: DataFrame) -> DataFrame:
    """Every defaulter row with its three public-record counts as int, missing as 0."""
    return defaulters_split.select(
        "member_id",
        truncated_count("pub_rec", True).alias("pub_rec"),
        truncated_count("pub_rec_bankruptcies", True).alias("pub_rec_bankruptcies"),
        truncated_count("inq_last_6mths", True).alias("inq_last_6mths"),
    )


def flagged_member_details(defaulters_split: DataFrame) -> DataFrame:
    """The flagged rows with their three counts as int, missing left NULL."""
    return defaulters_split.where(is_flagged()).select(
        "member_id",
        truncated_count("pub_rec", False).alias("pub_rec"),
        truncated_count("pub_rec_bankruptcies", False).alias("pub_rec_bankruptcies"),
        truncated_count("inq_last_6mths", False).alias("inq_last_6mths"),
    )
