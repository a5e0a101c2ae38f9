"""Ready-to-run queries over a folder of input tables.

Each function takes a session and the folder holding ``loan_records``,
``loan_file_lines``, ``loan_updates``, ``credit_reports``, ``member_exclusions``
and ``score_policies`` (Parquet), and returns a DataFrame. Queries that are whole jobs write their outputs
under the session's job root (see ``loanlens.sources.storage``) before
returning what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import points as P
from loanlens.functions.points import CODED_POLICY, DOCUMENTED_POLICY, ScorePolicy
from loanlens.functions.values import has_values
from loanlens.operators import (
    borrowers,
    cleaning,
    entities,
    exclusion,
    learning,
    profiling,
    reports,
    risk,
    scoring,
    servicing,
)
from loanlens.plans import jobs, refresh
from loanlens.plans.datasets import DEFAULT_AS_OF, LoanData
from loanlens.sources import catalog, loan_files
from loanlens.sources.storage import dataset_tag, job_root, read_csv
from loanlens.sources.tables import (
    read_credit_reports,
    read_loan_file_lines,
    read_loan_records,
    read_loan_updates,
    read_score_policies,
)
from loanlens.streaming import loan_files as streams
from loanlens.streaming import loan_updates as update_streams

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 7


def _data(spark: SparkSession, data_dir: str) -> LoanData:
    return LoanData.load(spark, data_dir)


def database_for(data_dir: str) -> str:
    """Catalog database the publishing jobs use for one input folder."""
    return f"loans_{dataset_tag(data_dir)}".lower()


def _policy(spark: SparkSession, data_dir: str, name: str) -> ScorePolicy:
    rows = read_score_policies(spark, data_dir).where(F.col("policy_name") == name).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one stored policy named {name!r}, found {len(rows)}")
    return ScorePolicy.from_row(rows[0])


# --- keys and entity splits ----------------------------------------------------

def member_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrower fingerprint of every raw loan row."""
    return entities.member_keys(read_loan_records(spark, data_dir))


def split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrower attributes of every raw row, with the borrower key and country 'USA'."""
    return _data(spark, data_dir).customers_split


def split_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan terms of every raw row with the loan id and the borrower key."""
    return _data(spark, data_dir).loans_split


def split_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment totals and dates of every raw row, by loan id."""
    return _data(spark, data_dir).repayments_split


def split_defaulters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit-history counts of every raw row, by borrower key, as raw doubles."""
    return _data(spark, data_dir).defaulters_split


def split_raw_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole first job: key the raw extract and write the four raw entity tables."""
    return jobs.split_raw_loans(_data(spark, data_dir), job_root(spark, data_dir))


def export_single_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each raw entity as one headed CSV file."""
    return jobs.export_single_csv(_data(spark, data_dir), job_root(spark, data_dir))


# --- cleaning -----------------------------------------------------------------

def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole customer cleaning job; writes Parquet and a CSV copy."""
    return jobs.clean_customers(_data(spark, data_dir), job_root(spark, data_dir))


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole loan cleaning job; writes Parquet and a CSV copy."""
    return jobs.clean_loans(_data(spark, data_dir), job_root(spark, data_dir))


def clean_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole repayment cleaning job; writes Parquet and a CSV copy."""
    return jobs.clean_repayments(_data(spark, data_dir), job_root(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer cleaning that fills missing tenure with the floored exact median."""
    data = _data(spark, data_dir)
    return cleaning.clean_customers(data.customers_split, data.as_of, fill="median")


def extract_defaulters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole credit-history job: write delinquencies, flagged members, record details."""
    return jobs.extract_defaulters(_data(spark, data_dir), job_root(spark, data_dir))


def delinquent_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit-history rows with a recent delinquency, counts truncated to int."""
    return _data(spark, data_dir).delinquencies


def flagged_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrower key of every credit-history row with a public record, bankruptcy or enquiry."""
    return _data(spark, data_dir).flagged


def record_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public-record counts of every credit-history row, truncated to int, missing as 0."""
    return _data(spark, data_dir).details


def flagged_member_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagged rows with their three counts as int, missing left NULL."""
    return cleaning.flagged_member_details(_data(spark, data_dir).defaulters_split)


# --- exclusion ----------------------------------------------------------------

def repeated_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ambiguous borrower keys, written as a headed CSV to the bad-data folder."""
    return jobs.write_repeated_members(_data(spark, data_dir), job_root(spark, data_dir))


def exclusion_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct borrower keys scoring leaves out: ambiguous keys plus the caller's entries."""
    return _data(spark, data_dir).excluded


def exclude_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customers without the caller's listed borrowers."""
    data = _data(spark, data_dir)
    return exclusion.exclude(data.customers, exclusion.listed_members(data.member_exclusions))


def exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on the exclusion list per reason, and how many match a borrower of the extract."""
    data = _data(spark, data_dir)
    return exclusion.exclusion_reasons(data.repeated, data.member_exclusions, data.key_counts)


def dedupe_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the one-row-per-borrower tables; report their row counts."""
    return jobs.dedupe_members(_data(spark, data_dir), job_root(spark, data_dir))


# --- scoring ------------------------------------------------------------------

def join_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment points per repayment joined to a kept borrower's loan."""
    data = _data(spark, data_dir)
    return scoring.join_payment_history(data.repayments, exclusion.single_rows(data.loans), data.excluded_keys)


def join_default_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment and credit-history points per kept borrower with a delinquency record."""
    return scoring.join_default_history(_data(spark, data_dir).history_inputs)


def join_financial_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten points per scored borrower."""
    return scoring.join_financial_health(_data(spark, data_dir).scoring_inputs)


def _payment_pairs(data: LoanData) -> DataFrame:
    return data.repayments.select(
        "loan_id", "last_payment_amount", "total_payment_received"
    ).join(data.loans.select("loan_id", "monthly_installment", "funded_amount"), on="loan_id")


def last_payment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points for each cleaned loan's last payment against its installment."""
    pairs = _payment_pairs(_data(spark, data_dir))
    return pairs.select(
        "loan_id", "last_payment_amount", "monthly_installment",
        P.last_payment_points("last_payment_amount", "monthly_installment", CODED_POLICY.terms())
        .alias("last_payment_pts"),
    )


def total_payment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points for each cleaned loan's total received against its funded amount."""
    pairs = _payment_pairs(_data(spark, data_dir))
    return pairs.select(
        "loan_id", "total_payment_received", "funded_amount",
        P.total_payment_points("total_payment_received", "funded_amount", CODED_POLICY.terms())
        .alias("total_payment_pts"),
    )


def delinquency_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points for the delinquency count of each delinquency row."""
    return _data(spark, data_dir).delinquencies.select(
        "member_id", "delinq_2yrs", P.delinquency_points("delinq_2yrs", CODED_POLICY.terms()).alias("delinq_pts")
    )


def public_record_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points for the public-record count of each record-details row."""
    return _data(spark, data_dir).details.select(
        "member_id", "pub_rec", P.public_record_points("pub_rec", CODED_POLICY.terms()).alias("public_records_pts")
    )


def bankruptcy_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points for the bankruptcy count of each record-details row."""
    return _data(spark, data_dir).details.select(
        "member_id", "pub_rec_bankruptcies",
        P.bankruptcy_points("pub_rec_bankruptcies", CODED_POLICY.terms()).alias("public_bankruptcies_pts"),
    )


def enquiry_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points for the six-month enquiry count of each record-details row."""
    return _data(spark, data_dir).details.select(
        "member_id", "inq_last_6mths", P.enquiry_points("inq_last_6mths", CODED_POLICY.terms()).alias("enq_pts")
    )


def loan_status_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points for the status of each cleaned loan."""
    return _data(spark, data_dir).loans.select(
        "loan_id", "loan_status", P.loan_status_points("loan_status", CODED_POLICY.terms()).alias("loan_status_pts")
    )


def home_ownership_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points for the home ownership of each cleaned customer row."""
    return _data(spark, data_dir).customers.select(
        "member_id", "home_ownership",
        P.home_ownership_points("home_ownership", CODED_POLICY.terms()).alias("home_pts"),
    )


def credit_limit_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit-limit points per cleaned loan, against the borrower's total high
    credit limit recorded on the same loan listing.

    Each listing carries both the funded amount and the borrower's limit, so
    the rule needs no join. Pairing every loan of a borrower with every
    customer row of that borrower instead would grow with the square of the
    borrower's listings, which for a borrower holding a large share of all
    rows is not a workable plan. Loans whose listing has no cleaned customer
    row (no stated income) get no row, as with a join to cleaned customers.
    """
    keyed = _data(spark, data_dir).keyed
    kept = cleaning.loans_complete(keyed).where(F.col("annual_inc").try_cast("decimal(18,2)").isNotNull())
    listed = kept.select(
        F.col("id").alias("loan_id"), "member_id",
        F.col("funded_amnt").try_cast("decimal(18,2)").alias("funded_amount"),
        F.col("tot_hi_cred_lim").try_cast("decimal(18,2)").alias("total_high_credit_limit"),
    )
    return listed.select(
        "*",
        P.credit_limit_points("funded_amount", "total_high_credit_limit", CODED_POLICY.terms())
        .alias("credit_limit_pts"),
    )


def sub_grade_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points for the grade and sub-grade of each cleaned customer row."""
    return _data(spark, data_dir).customers.select(
        "member_id", "grade", "sub_grade",
        P.sub_grade_points("grade", "sub_grade", CODED_POLICY.terms()).alias("grade_pts"),
    )


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three weighted components per scored borrower, coded weights."""
    return scoring.score_component_table(_data(spark, data_dir).scoring_inputs)


def score_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole scoring job: publish the cleaned tables, score from them, write the scores."""
    data = _data(spark, data_dir)
    root = job_root(spark, data_dir)
    database = database_for(data_dir)
    jobs.publish_tables(data, database, root)
    return jobs.score_loans(spark, database, root, CODED_POLICY)


def score_documented_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores under the stored 'documented' policy (weights 0.50, 0.20, 0.30)."""
    policy = _policy(spark, data_dir, DOCUMENTED_POLICY.policy_name)
    return _data(spark, data_dir).scores(policy)


def score_custom_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored borrower under every stored policy."""
    data = _data(spark, data_dir)
    return scoring.score_every_policy(data.scoring_inputs, read_score_policies(spark, data_dir))


# --- reports ------------------------------------------------------------------

def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored borrowers and their share per final grade."""
    return reports.grade_distribution(_data(spark, data_dir).scores())


def score_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored borrowers, average score and NULL scores per cleaned state."""
    data = _data(spark, data_dir)
    scored = scoring.score_members(data.scoring_inputs, CODED_POLICY, keep=("member_id", "address_state"))
    return reports.score_by_state(scored)


def policy_grade_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers per pair of grades under the coded and the stored documented weights."""
    documented = _policy(spark, data_dir, DOCUMENTED_POLICY.policy_name)
    return reports.policy_grade_changes(_data(spark, data_dir).scoring_inputs, CODED_POLICY, documented)


def exclusion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and borrowers each cleaned table loses to the exclusion list.

    Loans, delinquencies and record details are all projections of raw rows,
    so one aggregate per key over the raw rows counts all three (and gives the
    repeated keys); only cleaned customers need their own de-duplicated count.
    """
    data = _data(spark, data_dir)
    per_row_tables = data.keyed.groupBy("member_id").agg(
        F.count_if(has_values(data.keyed, cleaning.LOAN_REQUIRED)).alias("loans"),
        F.count_if(cleaning.is_delinquent()).alias("delinquencies"),
        F.count(F.lit(1)).alias("record_details"),
    )
    counted = per_row_tables.unpivot(
        "member_id", ["loans", "delinquencies", "record_details"], "table_name", "rows"
    )
    customers = data.customers.groupBy("member_id").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("customers").alias("table_name"), "member_id", "rows"
    )
    per_key = counted.select("table_name", "member_id", "rows").unionByName(customers)
    repeated = per_row_tables.where(F.col("record_details") > 1).select("member_id")
    excluded = exclusion.excluded_keys(repeated, data.member_exclusions)
    return reports.exclusion_impact_from_counts(
        per_key, excluded, ["customers", "loans", "delinquencies", "record_details"]
    )


def consolidated_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned tables and register the consolidated view over them."""
    data = _data(spark, data_dir)
    database = database_for(data_dir)
    jobs.publish_tables(data, database, job_root(spark, data_dir))
    return jobs.create_consolidated_view(spark, database)


def refresh_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables anew and materialize the consolidated view, stamped with the run's as-of time."""
    consolidated_view(spark, data_dir)
    return jobs.refresh_snapshot(spark, database_for(data_dir), job_root(spark, data_dir), DEFAULT_AS_OF)


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned and de-duplicated tables; report their row counts."""
    data = _data(spark, data_dir)
    return jobs.publish_tables(data, database_for(data_dir), job_root(spark, data_dir))


def portfolio_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, funded volume and charge-off share per grade over the consolidated loans."""
    return reports.portfolio_by_grade(_data(spark, data_dir).consolidated)


def vintage_charge_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge-off share by issue year and term over cleaned loans."""
    return reports.vintage_charge_off(_data(spark, data_dir).loans)


def top_borrowers_by_funded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 borrower keys with the largest funded total over cleaned loans."""
    return reports.top_borrowers_by_funded(_data(spark, data_dir).loans, 100)


def funded_rollup_state_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funded totals by state and grade, by state, and overall."""
    return reports.funded_rollup_state_grade(read_loan_records(spark, data_dir))


def duplicate_loan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan ids listed more than once, with their listings and distinct versions."""
    return reports.duplicate_loan_ids(read_loan_records(spark, data_dir))


def late_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered file's business date, deliveries, delay and lateness."""
    return reports.late_file_deliveries(read_loan_file_lines(spark, data_dir))


# --- profiles -----------------------------------------------------------------

def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before and after each cleaning step and in each extract."""
    return profiling.cleaning_row_counts(_data(spark, data_dir).keyed)


def distinct_member_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct borrower keys and rows of the raw extract."""
    return profiling.distinct_member_count(member_key(spark, data_dir))


def duplicate_member_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrower keys on more than one raw row, most frequent first."""
    return profiling.duplicate_member_keys(member_key(spark, data_dir))


def distinct_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customer rows against distinct whole customer rows."""
    return profiling.distinct_row_count(_data(spark, data_dir).customers_split)


def distinct_employment_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tenure values of the customer split with their counts."""
    return profiling.value_frequency(_data(spark, data_dir).customers_split, "emp_length", "customers")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing tenure before and after the fill, and missing payment dates."""
    data = _data(spark, data_dir)
    return profiling.null_counts(
        cleaning.customers_parsed(data.customers_split), data.customers, data.repayments
    )


def mean_employment_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored mean tenure over kept customers, before the fill."""
    return profiling.mean_employment_length(cleaning.customers_parsed(_data(spark, data_dir).customers_split))


def purpose_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned loans per normalized purpose, most frequent first."""
    return profiling.value_frequency(_data(spark, data_dir).loans, "loan_purpose", "total")


def delinquency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw two-year delinquency value, NULL and NaN as their own groups."""
    return profiling.value_frequency(_data(spark, data_dir).defaulters_split, "delinq_2yrs", "total")


def inconsistent_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete repayment rows with a zero total although principal was received."""
    return profiling.inconsistent_payments(_data(spark, data_dir).repayments_split)


def date_sentinel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment dates holding a numeric zero, after zero totals are dropped."""
    return profiling.date_sentinel_counts(cleaning.repayments_repaired(_data(spark, data_dir).repayments_split))


# --- approximate profiles and sampling ------------------------------------------


# --- delivered files ------------------------------------------------------------

def ingest_loan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered CSV lines into typed raw rows; write them and the quarantine."""
    root = job_root(spark, data_dir)
    return loan_files.ingest_to(
        read_loan_file_lines(spark, data_dir), f"{root}/raw/loan_files", f"{root}/bad/loan_file_quarantine"
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines of the latest deliveries per file and reason."""
    _, quarantined = loan_files.ingest(read_loan_file_lines(spark, data_dir))
    return loan_files.quarantine_summary(quarantined)


def infer_loan_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered files the way a first ingest would: header plus inferred types.

    The latest delivery of each file is written out as plain text files (data
    lines only), then read with CSV type inference; column names come from the
    files' own header line, bound by position.
    """
    root = job_root(spark, data_dir)
    lines = loan_files.latest_deliveries(read_loan_file_lines(spark, data_dir))
    header = lines.where(F.col("line_no") == 1).select("line").limit(1).collect()
    data_lines = lines.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != "")).select("line")
    path = f"{root}/raw/loan_file_text"
    data_lines.write.mode("overwrite").text(path)
    inferred = read_csv(spark, path, header=False, multi_line=False)
    if header:
        names = header[0][0].split(",")
        if len(names) != len(inferred.columns):
            raise ValueError(f"the header names {len(names)} columns, the lines hold {len(inferred.columns)}")
        inferred = inferred.toDF(*names)
    return inferred


def _stream_loan_file_lines(spark: SparkSession, data_dir: str, root: str) -> None:
    streams.run_loan_file_stream(
        spark, f"{data_dir}/loan_file_lines.parquet*", f"{root}/streams/loan_files/log",
        f"{root}/streams/loan_files/checkpoint",
    )


def stream_loan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered lines through the checkpointed ingest; return the current rows."""
    root = job_root(spark, data_dir)
    _stream_loan_file_lines(spark, data_dir, root)
    current = streams.current_rows(spark, f"{root}/streams/loan_files/log")
    return current.select("file_name", "line_no", "id", "loan_amnt", "loan_status", "delivered_at")


def stream_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good loan lines and files per business date, from the streamed ingest."""
    root = job_root(spark, data_dir)
    _stream_loan_file_lines(spark, data_dir, root)
    return streams.delivery_counts(spark, f"{root}/streams/loan_files/log")


# --- daily refresh --------------------------------------------------------------

def refresh_scores(spark: SparkSession, data_dir: str, as_of: str = "2020-02-01 00:00:00") -> DataFrame:
    """Whole daily run: bring the extract up to date, rescore every borrower, keep the scores per as-of time."""
    return refresh.refresh_scores(
        refresh.Arrivals.load(spark, data_dir), database_for(data_dir), job_root(spark, data_dir), as_of)


def score_drift(spark: SparkSession, data_dir: str, earlier: str = "2019-04-01 00:00:00",
                later: str = "2019-10-01 00:00:00") -> DataFrame:
    """Grade moves per borrower between the score runs of two as-of times."""
    return reports.score_drift(refresh_scores(spark, data_dir, earlier), refresh_scores(spark, data_dir, later))


def score_backtest(spark: SparkSession, data_dir: str, as_of: str = "2019-01-01 00:00:00") -> DataFrame:
    """Open loans per final grade at scoring time, and the share charged off since."""
    return refresh.score_backtest(refresh.Arrivals.load(spark, data_dir), job_root(spark, data_dir), as_of)


def late_delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of late and re-delivered files, with their borrower's grade with and without those files."""
    return refresh.late_delivery_impact(refresh.Arrivals.load(spark, data_dir), job_root(spark, data_dir))


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of loans that move from each status to each other between month ends."""
    return servicing.status_roll_rates(read_loan_updates(spark, data_dir))


def stream_loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the servicing updates through a checkpointed job; return every loan's current state."""
    folder = f"{job_root(spark, data_dir)}/streams/loan_updates"
    update_streams.run_loan_update_stream(
        spark, f"{data_dir}/loan_updates.parquet*", f"{folder}/log", f"{folder}/checkpoint")
    return update_streams.current_states(spark, f"{folder}/log").select(
        "loan_id", "update_id", "updated_at", "loan_status", "total_pymnt", "total_rec_prncp", "total_rec_int",
        "total_rec_late_fee", "last_pymnt_d", "last_pymnt_amnt", "next_pymnt_d")


def unscored_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers who get no score, each with the first reason why."""
    data = _data(spark, data_dir)
    return reports.unscored_members(data.keyed, data.repayments, exclusion.listed_members(data.member_exclusions))


def score_reasons(spark: SparkSession, data_dir: str, reasons_kept: int = 4) -> DataFrame:
    """The rules that cost every scored borrower most."""
    return scoring.score_reasons(_data(spark, data_dir).scoring_inputs, reasons_kept)


def score_shift(spark: SparkSession, data_dir: str, earlier: str = "2019-04-01 00:00:00",
                later: str = "2019-10-01 00:00:00") -> DataFrame:
    """The largest gap between the score distributions of two as-of times, and where it lies."""
    return reports.score_shift(refresh_scores(spark, data_dir, earlier), refresh_scores(spark, data_dir, later))


def refresh_scores_changed(spark: SparkSession, data_dir: str, previous: str = "2019-10-01 00:00:00",
                           as_of: str = "2019-10-02 00:00:00") -> DataFrame:
    """The daily run from the previous run's scores, rescoring only borrowers touched since."""
    arrivals, database, root = refresh.Arrivals.load(spark, data_dir), database_for(data_dir), job_root(spark, data_dir)
    refresh.refresh_scores(arrivals, database, root, previous)
    return refresh.refresh_scores_changed(arrivals, database, root, previous, as_of)


# --- loans over time --------------------------------------------------------------

def report_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands of each credit-report measure whose charge-off rate only rises with risk."""
    return risk.risk_bands(read_credit_reports(spark, data_dir), read_loan_records(spark, data_dir))


def charge_off_survival(spark: SparkSession, data_dir: str, as_of: str = "2020-02-01 00:00:00") -> DataFrame:
    """Share of loans per grade not yet charged off at each age in months."""
    arrivals = refresh.Arrivals.load(spark, data_dir).by(as_of)
    return risk.charge_off_survival(refresh.current_rows(arrivals)[0], as_of)


def loan_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly return of every ended loan, from what was paid out and what came back when."""
    return risk.loan_yield(_data(spark, data_dir).keyed)


def loan_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each state of every loan with servicing updates was valid, kept as table ``loan_states``."""
    return catalog.replace_table(
        servicing.state_history(read_loan_updates(spark, data_dir)), database_for(data_dir), "loan_states",
        f"{job_root(spark, data_dir)}/processed/loan_states")


def monthly_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal, interest and late fees received per month."""
    return servicing.monthly_collections(read_loan_updates(spark, data_dir), read_loan_records(spark, data_dir))


def loan_status_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the servicing updates; return loans that got worse twice in a row or fell silent."""
    folder = f"{job_root(spark, data_dir)}/streams/loan_alerts"
    update_streams.run_loan_update_stream(
        spark, f"{data_dir}/loan_updates.parquet*", f"{folder}/log", f"{folder}/checkpoint",
        reduce=servicing.status_entries)
    return update_streams.current_alerts(spark, f"{folder}/log")


# --- borrowers --------------------------------------------------------------------

def linked_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrower keys grouped by who may be the same person."""
    return borrowers.linked_borrowers(
        _data(spark, data_dir).keyed, f"{job_root(spark, data_dir)}/processed/linked_borrowers")


def members_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated borrowers per issue month, trailing year and to date; keeps the sketches as ``borrowers_by_month``."""
    sketches = catalog.replace_table(
        borrowers.monthly_sketches(_data(spark, data_dir).keyed), database_for(data_dir), "borrowers_by_month",
        f"{job_root(spark, data_dir)}/processed/borrowers_by_month")
    return borrowers.members_by_period(sketches)


# --- learned models -------------------------------------------------------------

def default_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge-off probability of every complete loan from a logistic model."""
    features = learning.loan_features(_data(spark, data_dir).keyed)
    scored, auc = learning.default_risk_model(features)
    return scored.withColumn("held_out_auc", F.lit(auc))


def score_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component weights fitted to separate charged-off from fully paid borrowers."""
    data = _data(spark, data_dir)
    sums = learning.component_sums(data.scoring_inputs)
    rows = learning.fit_component_weights(sums)
    return spark.createDataFrame(
        rows,
        "weights string, weight_payment double, weight_default double, weight_financial double, "
        "auc double, members bigint",
    )

