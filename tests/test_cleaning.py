"""Cleaning steps on small rows built here, including the awkward ones.

Every borrower and loan row in this module is made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from loanlens.functions.values import (
    above_zero,
    digits_to_int,
    is_numeric_zero,
    issue_year,
    normalize_state,
    term_years,
    truncated_count,
)
from loanlens.operators import cleaning, exclusion, profiling
from loanlens.operators.entities import split_customers, split_loans, with_member_key
from loanlens.schemas import RAW_LOAN_COLUMNS, RAW_LOAN_DDL

NAN = float("nan")


def one_column(spark, kind, values, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr).collect()]


def raw_rows(spark, rows: list[dict]):
    """Raw extract rows; columns not given are NULL."""
    names = [n for n, _ in RAW_LOAN_COLUMNS]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_LOAN_DDL)


def test_member_key_recipe(spark):
    import hashlib

    base = {"id": "1", "emp_title": "Teacher", "emp_length": "10+ years", "home_ownership": "RENT",
            "annual_inc": 72000.0, "zip_code": "112xx", "addr_state": "NY", "grade": "B", "sub_grade": "B3",
            "verification_status": "Verified"}
    rows = [base, dict(base, id="2"), dict(base, id="3", sub_grade="B4"), {"id": "4"},
            dict(base, id="5", emp_title=None), dict(base, id="6", emp_title=" teacher")]
    keys = {r.id: r.member_id for r in with_member_key(raw_rows(spark, rows)).select("id", "member_id").collect()}
    text = "Teacher||10+ years||RENT||72000.00||112xx||NY||B||B3||Verified"
    assert keys["1"] == hashlib.sha256(text.encode()).hexdigest()
    assert keys["1"] == keys["2"]
    assert keys["3"] != keys["1"]
    assert keys["4"] == hashlib.sha256(b"").hexdigest()
    assert keys["5"] == hashlib.sha256(text.replace("Teacher||", "", 1).encode()).hexdigest()
    assert keys["6"] != keys["1"]


def test_digits_and_terms(spark):
    assert one_column(spark, "string", ["10+ years", "< 1 year", "n/a", "", None, "3 years"], digits_to_int("v")) == [
        10, 1, None, None, None, 3]
    assert one_column(spark, "string", [" 36 months", " 60 months", " 18 months", "months", None],
                      term_years("v")) == [3, 5, 1, None, None]


def test_state_and_sentinels(spark):
    assert one_column(spark, "string", ["CA", "", "Calif.", None, "ca"], normalize_state("v")) == [
        "CA", "", "NA", None, "ca"]
    assert one_column(spark, "string", ["0", "0.0", "Jan-2019", None, "1"], is_numeric_zero("v")) == [
        True, True, False, False, False]
    assert one_column(spark, "string", ["Dec-2015", "2015", None, "Dec-15", "x-y"], issue_year("v")) == [
        2015, None, None, 15, None]


def test_counts_truncate_toward_zero(spark):
    values = [2.7, -1.5, None, NAN, 0.5, 3.0]
    assert one_column(spark, "double", values, truncated_count("v", True)) == [2, -1, 0, 0, 0, 3]
    assert one_column(spark, "double", values, truncated_count("v", False)) == [2, -1, None, None, 0, 3]
    assert one_column(spark, "double", values, above_zero("v")) == [True, False, False, False, True, True]


def test_clean_customers_steps(spark):
    base = {"emp_title": "Nurse", "home_ownership": "RENT", "zip_code": "100xx", "grade": "A", "sub_grade": "A1",
            "verification_status": "Verified", "tot_hi_cred_lim": 1000.0, "application_type": "Individual"}
    rows = [
        dict(base, id="1", emp_length="1 year", annual_inc=10.0, addr_state="CA"),
        dict(base, id="1b", emp_length="1 year", annual_inc=10.0, addr_state="CA"),  # an exact copy
        dict(base, id="2", emp_length="2 years", annual_inc=20.0, addr_state="Calif."),
        dict(base, id="3", emp_length="4 years", annual_inc=30.0, addr_state=None),
        dict(base, id="4", emp_length="10+ years", annual_inc=40.0, addr_state=""),
        dict(base, id="5", emp_length="n/a", annual_inc=50.0, addr_state="NY"),
        dict(base, id="6", emp_length="3 years", annual_inc=None, addr_state="NY"),  # no income: dropped
        dict(base, id="7", emp_length=None, annual_inc=60.0, addr_state="NY", tot_hi_cred_lim=2000.0),
    ]
    split = split_customers(with_member_key(raw_rows(spark, rows)))
    mean = cleaning.clean_customers(split, "2020-01-01 00:00:00").orderBy("annual_income").collect()
    assert [r.annual_income for r in mean] == [D("10.00"), D("20.00"), D("30.00"), D("40.00"), D("50.00"), D("60.00")]
    # tenure 1, 2, 4, 10 -> floor(mean 4.25) = 4 fills the two missing values
    assert [r.emp_length for r in mean] == [1, 2, 4, 10, 4, 4]
    assert [r.address_state for r in mean] == ["CA", "NA", None, "", "NY", "NY"]
    assert {str(r.ingest_date) for r in mean} == {"2020-01-01 00:00:00"}
    median = cleaning.clean_customers(split, "2020-01-01 00:00:00", fill="median").orderBy("annual_income").collect()
    # median of 1, 2, 4, 10 is 3
    assert [r.emp_length for r in median] == [1, 2, 4, 10, 3, 3]


def test_fill_leaves_all_null_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "emp_length int")
    assert [r[0] for r in cleaning.fill_with_floor_statistic(df, "emp_length", "mean").collect()] == [None, None]


def test_clean_loans_drops_incomplete_and_maps_purpose(spark):
    full = {"loan_amnt": 1000.0, "funded_amnt": 1000.0, "term": " 36 months", "int_rate": 10.0,
            "installment": 30.0, "issue_d": "Jan-2018", "loan_status": "Current", "purpose": "car"}
    rows = [dict(full, id="ok")]
    for column in ["loan_amnt", "funded_amnt", "term", "int_rate", "installment", "issue_d", "loan_status", "purpose"]:
        rows.append(dict(full, id=f"null_{column}", **{column: None}))
    rows.append(dict(full, id="nan_amount", loan_amnt=NAN))
    rows.append(dict(full, id="no_digits", term="months"))
    rows.append(dict(full, id="no_title", title=None))
    for purpose in ["Car", "boat", "other", "educational"]:
        rows.append(dict(full, id=f"p_{purpose}", purpose=purpose))
    loans = cleaning.clean_loans(split_loans(with_member_key(raw_rows(spark, rows))), "2020-01-01")
    got = {r.loan_id: r for r in loans.collect()}
    assert set(got) == {"ok", "no_digits", "no_title", "p_Car", "p_boat", "p_other", "p_educational"}
    assert got["no_digits"].loan_term_years is None
    assert got["ok"].loan_term_years == 3
    assert got["p_Car"].loan_purpose == "Other"
    assert got["p_boat"].loan_purpose == "Other"
    assert got["p_other"].loan_purpose == "other"
    assert got["p_educational"].loan_purpose == "educational"


def test_clean_repayments_repair_and_drop(spark):
    def row(i, p, it, fee, total, last=10.0, last_d="Jan-2019", next_d=None):
        return {"id": i, "total_rec_prncp": p, "total_rec_int": it, "total_rec_late_fee": fee, "total_pymnt": total,
                "last_pymnt_amnt": last, "last_pymnt_d": last_d, "next_pymnt_d": next_d}
    rows = [row("repair", 100.0, 10.0, 5.0, 0.0), row("drop", 0.0, 10.0, 0.0, 0.0), row("keep", 100.0, 10.0, 5.0, 90.0),
            row("negative", 100.0, 0.0, 0.0, -5.0), row("null_last", 1.0, 1.0, 0.0, 2.0, last=None),
            row("nan_total", 1.0, 1.0, 0.0, NAN), row("dates", 1.0, 1.0, 0.0, 2.0, last_d="0.0", next_d="0")]
    raw = raw_rows(spark, rows).select(
        F.col("id").alias("loan_id"), "total_rec_prncp", "total_rec_int", "total_rec_late_fee", "total_pymnt",
        "last_pymnt_amnt", "last_pymnt_d", "next_pymnt_d")
    got = {r.loan_id: r for r in cleaning.clean_repayments(raw, "2020-01-01").collect()}
    assert set(got) == {"repair", "keep", "negative", "dates"}
    assert got["repair"].total_payment_received == D("115.00")
    assert got["keep"].total_payment_received == D("90.00")
    assert got["negative"].total_payment_received == D("-5.00")
    assert got["dates"].last_payment_date is None and got["dates"].next_payment_date is None
    assert got["repair"].last_payment_date == "Jan-2019"
    assert profiling.inconsistent_payments(raw).count() == 1


def test_delinquency_extract(spark):
    rows = [(0.0, 0.0), (None, None), (0.0, 12.0), (1.0, None), (0.0, 0.5), (2.7, None), (NAN, NAN), (-1.0, None)]
    raw = spark.createDataFrame(
        [(f"m{i}", d, 5.0, m) for i, (d, m) in enumerate(rows)],
        "member_id string, delinq_2yrs double, delinq_amnt double, mths_since_last_delinq double")
    got = {r.member_id: r for r in cleaning.delinquent_members(raw).collect()}
    assert set(got) == {"m2", "m3", "m4", "m5"}
    assert got["m4"].mths_since_last_delinq == 0
    assert got["m5"].delinq_2yrs == 2
    assert got["m3"].mths_since_last_delinq is None


def test_flagged_and_details(spark):
    rows = [("a", 1.5, None, None), ("b", 0.0, 0.0, 0.0), ("c", NAN, None, 0.0), ("d", None, None, 2.0),
            ("e", -3.0, 0.0, 0.0)]
    raw = spark.createDataFrame(rows, "member_id string, pub_rec double, pub_rec_bankruptcies double, "
                                      "inq_last_6mths double")
    assert sorted(r.member_id for r in cleaning.flagged_members(raw).collect()) == ["a", "d"]
    details = {r.member_id: r for r in cleaning.record_details(raw).collect()}
    assert len(details) == 5
    assert (details["a"].pub_rec, details["a"].pub_rec_bankruptcies) == (1, 0)
    assert details["c"].pub_rec == 0
    assert details["e"].pub_rec == -3
    flagged = {r.member_id: r for r in cleaning.flagged_member_details(raw).collect()}
    assert flagged["a"].pub_rec_bankruptcies is None


def test_exclusion_ignores_null_entries(spark):
    table = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "member_id string, n int")
    listed = spark.createDataFrame([("a",), (None,)], "member_id string")
    assert sorted(r.n for r in exclusion.exclude(table, listed).collect()) == [2, 3]
    empty = spark.createDataFrame([], "member_id string")
    assert exclusion.exclude(table, empty).count() == 3


def test_repeated_members_counts_each_table_alone(spark):
    a = spark.createDataFrame([("x",), ("y",)], "member_id string")
    b = spark.createDataFrame([("y",), ("z",), ("z",)], "member_id string")
    assert sorted(r.member_id for r in exclusion.repeated_members(a, b).collect()) == ["z"]
