"""Column lists and declared types for every table the jobs read or write.

Declaring the types up front keeps reads free of schema inference (one less
pass over the data) and makes every job fail fast when an input drifts.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_TEXT = "decimal(18,2)"
TOTAL = T.DecimalType(28, 2)
POINTS_DECIMAL = "decimal(6,2)"
SCORE_DECIMAL = "decimal(17,4)"

# The 40 columns of a raw accepted-loan extract, in file order, with the types a
# CSV reader infers for them (text as string, every number as double).
RAW_LOAN_COLUMNS: list[tuple[str, str]] = [
    ("id", "string"),
    ("loan_amnt", "double"),
    ("funded_amnt", "double"),
    ("term", "string"),
    ("int_rate", "double"),
    ("installment", "double"),
    ("grade", "string"),
    ("sub_grade", "string"),
    ("emp_title", "string"),
    ("emp_length", "string"),
    ("home_ownership", "string"),
    ("annual_inc", "double"),
    ("verification_status", "string"),
    ("issue_d", "string"),
    ("loan_status", "string"),
    ("desc", "string"),
    ("purpose", "string"),
    ("title", "string"),
    ("zip_code", "string"),
    ("addr_state", "string"),
    ("delinq_2yrs", "double"),
    ("inq_last_6mths", "double"),
    ("mths_since_last_delinq", "double"),
    ("mths_since_last_record", "double"),
    ("pub_rec", "double"),
    ("total_pymnt", "double"),
    ("total_rec_prncp", "double"),
    ("total_rec_int", "double"),
    ("total_rec_late_fee", "double"),
    ("last_pymnt_d", "string"),
    ("last_pymnt_amnt", "double"),
    ("next_pymnt_d", "string"),
    ("policy_code", "double"),
    ("application_type", "string"),
    ("annual_inc_joint", "double"),
    ("verification_status_joint", "string"),
    ("tot_hi_cred_lim", "double"),
    ("delinq_amnt", "double"),
    ("pub_rec_bankruptcies", "double"),
    ("initial_list_status", "string"),
]

RAW_LOAN_NAMES = [name for name, _ in RAW_LOAN_COLUMNS]
RAW_LOAN_DDL = ", ".join(f"`{name}` {kind}" for name, kind in RAW_LOAN_COLUMNS)
RAW_NUMERIC = [name for name, kind in RAW_LOAN_COLUMNS if kind == "double"]

LOAN_FILE_LINES_DDL = (
    "file_name string, line_no bigint, line string, delivered_at timestamp_ntz"
)
MEMBER_EXCLUSIONS_DDL = (
    "entry_id bigint, member_id string, reason string, listed_at timestamp_ntz"
)
LOAN_UPDATES_DDL = (
    "update_id bigint, loan_id string, updated_at timestamp_ntz, loan_status string, "
    "total_pymnt double, total_rec_prncp double, total_rec_int double, "
    "total_rec_late_fee double, last_pymnt_d string, last_pymnt_amnt double, next_pymnt_d string"
)
CREDIT_REPORTS_DDL = (
    "report_id bigint, loan_id string, credit_score double, debt_to_income double, "
    "revolving_utilization double, open_accounts int, oldest_account string"
)
SCORE_POLICIES_DDL = (
    "policy_name string, unacceptable int, very_bad int, bad int, good int, "
    "very_good int, excellent int, weight_payment decimal(5,2), "
    "weight_default decimal(5,2), weight_financial decimal(5,2), cutoff_a int, "
    "cutoff_b int, cutoff_c int, cutoff_d int, cutoff_e int"
)

# Entity projections of the raw extract (raw names, raw types).
CUSTOMER_SPLIT_COLUMNS = [
    "member_id", "emp_title", "emp_length", "home_ownership", "annual_inc",
    "addr_state", "zip_code", "country", "grade", "sub_grade",
    "verification_status", "tot_hi_cred_lim", "application_type",
    "annual_inc_joint", "verification_status_joint",
]
LOAN_SPLIT_COLUMNS = [
    "loan_id", "member_id", "loan_amnt", "funded_amnt", "term", "int_rate",
    "installment", "issue_d", "loan_status", "purpose", "title",
]
REPAYMENT_SPLIT_COLUMNS = [
    "loan_id", "total_rec_prncp", "total_rec_int", "total_rec_late_fee",
    "total_pymnt", "last_pymnt_amnt", "last_pymnt_d", "next_pymnt_d",
]
DEFAULTER_SPLIT_COLUMNS = [
    "member_id", "delinq_2yrs", "delinq_amnt", "pub_rec", "pub_rec_bankruptcies",
    "inq_last_6mths", "total_rec_late_fee", "mths_since_last_delinq",
    "mths_since_last_record",
]

# Cleaned entity columns, in output order.
CLEAN_CUSTOMER_COLUMNS = [
    "member_id", "emp_title", "emp_length", "home_ownership", "annual_income",
    "address_state", "address_zipcode", "address_country", "grade", "sub_grade",
    "verification_status", "total_high_credit_limit", "application_type",
    "join_annual_income", "verification_status_joint", "ingest_date",
]
CLEAN_LOAN_COLUMNS = [
    "loan_id", "member_id", "loan_amount", "funded_amount", "loan_term_years",
    "interest_rate", "monthly_installment", "issue_date", "loan_status",
    "loan_purpose", "loan_title", "ingest_date",
]
CLEAN_REPAYMENT_COLUMNS = [
    "loan_id", "total_principal_received", "total_interest_received",
    "total_late_fee_received", "total_payment_received", "last_payment_amount",
    "last_payment_date", "next_payment_date", "ingest_date",
]
DELINQUENCY_COLUMNS = ["member_id", "delinq_2yrs", "delinq_amnt", "mths_since_last_delinq"]
RECORD_DETAIL_COLUMNS = ["member_id", "pub_rec", "pub_rec_bankruptcies", "inq_last_6mths"]

SCORE_COLUMNS = [
    "member_id", "payment_history_pts", "defaulters_history_pts",
    "financial_health_pts", "loan_score", "loan_final_grade",
]
