"""Split a raw loan extract into its four entities.

Each entity is a pure projection of the keyed raw rows: one output row per
raw row, repeats kept, so the split needs no shuffle and reads only the
columns the entity uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.keys import member_key

COUNTRY = "USA"


def with_member_key(raw: DataFrame) -> DataFrame:
    """The raw rows with the borrower fingerprint as ``member_id``."""
    return raw.withColumn("member_id", member_key())


def member_keys(raw: DataFrame) -> DataFrame:
    """(id, member_id) for every raw row, repeats kept."""
    return raw.select("id", member_key().alias("member_id"))


def split_customers(keyed: DataFrame) -> DataFrame:
    """Borrower attributes of each raw row, with the key and a constant country."""
    return keyed.select(
        "member_id", "emp_title", "emp_length", "home_ownership", "annual_inc",
        "addr_state", "zip_code", F.lit(COUNTRY).alias("country"), "grade",
        "sub_grade", "verification_status", "tot_hi_cred_lim", "application_type",
        "annual_inc_joint", "verification_status_joint",
    )


def split_loans(keyed: DataFrame) -> DataFrame:
    """Loan terms of each raw row with both keys."""
    return keyed.select(
        F.col("id").alias("loan_id"), "member_id", "loan_amnt", "funded_amnt",
        "term", "int_rate", "installment", "issue_d", "loan_status", "purpose",
        "title",
    )


def split_repayments(keyed: DataFrame) -> DataFrame:
    """Payment totals and dates of each raw row, by loan."""
    return keyed.select(
        F.col("id").alias("loan_id"), "total_rec_prncp", "total_rec_int",
        "total_rec_late_fee", "total_pymnt", "last_pymnt_amnt", "last_pymnt_d",
        "next_pymnt_d",
    )


def split_defaulters(keyed: DataFrame) -> DataFrame:
    """Credit-history counts of each raw row, by borrower key (raw doubles)."""
    return keyed.select(
        "member_id", "delinq_2yrs", "delinq_amnt", "pub_rec",
        "pub_rec_bankruptcies", "inq_last_6mths", "total_rec_late_fee",
        "mths_since_last_delinq", "mths_since_last_record",
    )


ENTITY_SPLITS = {
    "customers": split_customers,
    "loans": split_loans,
    "repayments": split_repayments,
    "defaulters": split_defaulters,
}
