"""Portfolio reports over cleaned and scored loans, and delivery reports.

All reports are grouped aggregates. Spark computes partial aggregates before
the shuffle, so a group holding a third of all rows costs one partial row per
map task. Totals over a grouped result use a window over that result only
(a handful of rows), never over the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.keys import packed, unpacked
from loanlens.functions.points import CODED_POLICY, DOCUMENTED_POLICY, ScorePolicy
from loanlens.functions.values import has_values, is_charged_off, issue_year, money
from loanlens.operators import cleaning, scoring
from loanlens.operators.exclusion import exclude
from loanlens.schemas import RAW_LOAN_NAMES, TOTAL


def grade_distribution(scores: DataFrame) -> DataFrame:
    """Scored borrowers and their share per final grade (NULL grade its own row)."""
    per_grade = scores.groupBy("loan_final_grade").agg(F.count(F.lit(1)).alias("members"))
    everyone = Window.partitionBy()
    return per_grade.select(
        "loan_final_grade", "members",
        (F.col("members") / F.sum("members").over(everyone)).cast("double").alias("share"),
    )


def score_by_state(scored: DataFrame) -> DataFrame:
    """Scored borrowers, average score and NULL scores per cleaned state."""
    return scored.groupBy("address_state").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg(F.col("loan_score").cast("double")).alias("avg_score"),
        F.count_if(F.col("loan_score").isNull()).alias("null_scores"),
    )


def policy_grade_changes(inputs: DataFrame, before: ScorePolicy = CODED_POLICY,
                         after: ScorePolicy = DOCUMENTED_POLICY) -> DataFrame:
    """Borrowers per (grade under ``before``, grade under ``after``).

    Both policies score the same rows, so both grades come from one projection
    over the scoring inputs instead of a join of two scored tables.
    """
    graded = inputs.select(
        "member_id", scoring.grade_expression(before.terms()).alias("coded_grade"),
        scoring.grade_expression(after.terms()).alias("documented_grade"),
    )
    return graded.groupBy("coded_grade", "documented_grade").agg(F.count_distinct("member_id").alias("members"))


def lowest_scores(scores: DataFrame) -> DataFrame:
    """One row per borrower: the lowest known score with its grade."""
    lowest = F.min(F.struct(F.col("loan_score").isNull(), "loan_score", "loan_final_grade"))
    return scores.groupBy("member_id").agg(lowest.alias("lowest")).select(
        "member_id", "lowest.loan_score", "lowest.loan_final_grade")


def score_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """How each borrower's grade moved between two score runs.

    ``change`` is entered or left when only one run has the borrower, unknown
    when a grade is NULL, else same, better (nearer to A) or worse.
    """
    def side(scores: DataFrame, name: str) -> DataFrame:
        return lowest_scores(scores.withColumn("member_id", packed("member_id"))).select(
            "member_id", F.col("loan_score").alias(f"{name}_score"),
            F.col("loan_final_grade").alias(f"{name}_grade"), F.lit(True).alias(f"in_{name}"))

    before, after = F.col("earlier_grade"), F.col("later_grade")
    change = (
        F.when(F.col("in_earlier").isNull(), "entered").when(F.col("in_later").isNull(), "left")
        .when(before.isNull() | after.isNull(), "unknown").when(before == after, "same")
        .when(after < before, "better").otherwise("worse")
    )
    return side(earlier, "earlier").join(side(later, "later"), on="member_id", how="full").select(
        unpacked("member_id").alias("member_id"), "earlier_score", "later_score", "earlier_grade", "later_grade", change.alias("change"))


def score_backtest(scored: DataFrame, latest: DataFrame) -> DataFrame:
    """Per final grade, borrowers whose loan was open when scored and how many were charged off in the end.

    ``scored`` has each borrower's loan ``id`` and its status then; ``latest``
    the latest update of each loan. A loan without an update kept its status.
    """
    status = F.coalesce(F.lower("loan_status"), F.lit(""))
    still_open = scored.where(~status.contains("fully paid") & ~status.contains("charged off"))
    final = latest.select(F.col("loan_id").alias("id"), F.col("loan_status").alias("final_status"),
                          F.lit(True).alias("updated"))
    outcome = F.when(F.col("updated"), is_charged_off("final_status")).otherwise(is_charged_off("loan_status"))
    per_member = still_open.join(final, on="id", how="left").groupBy("loan_final_grade", "member_id").agg(
        F.bool_or(outcome).alias("charged_off"))
    return per_member.groupBy("loan_final_grade").agg(
        F.count(F.lit(1)).alias("members"), F.count_if("charged_off").alias("charged_off"),
    ).withColumn("charge_off_rate", (F.col("charged_off") / F.col("members")).cast("double"))


def unscored_members(keyed: DataFrame, repayments: DataFrame, listed: DataFrame) -> DataFrame:
    """Borrowers without a score and the first reason why.

    A borrower on one raw row has a row in a cleaned table exactly when that raw
    row passes the table's filter, so one aggregate per borrower answers all but
    two reasons: the caller's list and the payments, which are looked up.
    """
    per_member = keyed.select(
        "member_id", "id", money("annual_inc").isNotNull().alias("has_income"),
        has_values(keyed, cleaning.LOAN_REQUIRED).alias("complete"), cleaning.is_delinquent().alias("delinquent"),
    ).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *(F.any_value(name).alias(name) for name in ("id", "has_income", "complete", "delinquent")),
    )
    on_list = listed.select("member_id").distinct().withColumn("listed", F.lit(True))
    paid = repayments.select(F.col("loan_id").alias("id")).distinct().withColumn("paid", F.lit(True))
    reason = (
        F.when(F.col("listed"), "listed").when(F.col("rows") > 1, "repeated")
        .when(~F.col("has_income"), "no_income").when(~F.col("complete"), "incomplete_loan")
        .when(F.col("paid").isNull(), "no_payment").when(~F.col("delinquent"), "no_delinquency")
    )
    found = per_member.join(on_list, on="member_id", how="left").join(paid, on="id", how="left")
    return found.select("member_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def exclusion_impact_from_counts(per_key: DataFrame, excluded: DataFrame, tables: list[str]) -> DataFrame:
    """Rows before and after removing listed borrowers, and borrowers removed, for each of ``tables``.

    ``per_key`` holds rows already counted per (table_name, member_id), so a hot
    key meets the list once. A table without rows is reported with zeros.
    """
    flags = excluded.where(F.col("member_id").isNotNull()).select("member_id").distinct().select(
        "member_id", F.lit(True).alias("listed")
    )
    none = per_key.sparkSession.createDataFrame([(t, None, 0) for t in tables], "table_name string, member_id string, rows bigint")
    marked = per_key.where(F.col("rows") > 0).unionByName(none).join(flags, on="member_id", how="left")
    listed = F.coalesce(F.col("listed"), F.lit(False))
    return marked.groupBy("table_name").agg(
        F.sum("rows").cast("bigint").alias("rows_before"),
        F.coalesce(F.sum(F.when(~listed, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_after"),
        F.count_if(listed).alias("members_removed"),
    )


def consolidated_loans(loans: DataFrame, repayments: DataFrame, customers_new: DataFrame,
                       delinquencies_new: DataFrame, details_new: DataFrame,
                       excluded: DataFrame) -> DataFrame:
    """One row per kept cleaned loan with its repayment, borrower and credit history.

    Loans of listed borrowers are removed first; the remaining loans are
    left-joined on ``loan_id`` to repayments and on ``member_id`` to the
    one-row-per-borrower tables, which keeps one row per kept loan.
    """
    kept = exclude(loans, excluded).select(
        "loan_id", "member_id", "funded_amount", "loan_status", "loan_purpose"
    )
    joined = (
        kept.join(repayments.select("loan_id", "total_payment_received", "last_payment_amount"),
                  on="loan_id", how="left")
        .join(customers_new.select("member_id", "annual_income", "address_state", "grade", "sub_grade"),
              on="member_id", how="left")
        .join(delinquencies_new.select("member_id", "delinq_2yrs"), on="member_id", how="left")
        .join(details_new.select("member_id", "pub_rec", "inq_last_6mths"), on="member_id", how="left")
    )
    return joined.select(
        "loan_id", "member_id", "funded_amount", "loan_status", "loan_purpose",
        "total_payment_received", "last_payment_amount", "annual_income",
        "address_state", "grade", "sub_grade", "delinq_2yrs", "pub_rec", "inq_last_6mths",
    )


def portfolio_by_grade(consolidated: DataFrame) -> DataFrame:
    """Loans, funded volume and charge-off share per credit grade."""
    charged = is_charged_off("loan_status")
    return consolidated.groupBy("grade").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("funded_amount").cast(TOTAL).alias("funded"),
        F.count_if(charged).alias("charged_off"),
    ).withColumn("charge_off_rate", (F.col("charged_off") / F.col("loans")).cast("double"))


def vintage_charge_off(loans: DataFrame) -> DataFrame:
    """Charge-off share by issue year and term of cleaned loans."""
    return loans.groupBy(
        issue_year("issue_date").alias("issue_year"), "loan_term_years"
    ).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(is_charged_off("loan_status")).alias("charged_off"),
    ).withColumn("charge_off_rate", (F.col("charged_off") / F.col("loans")).cast("double"))


def top_borrowers_by_funded(loans: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` borrower keys with the largest total funded amount.

    The ordered limit runs as a per-partition top-n followed by a merge of
    those small lists, so no global sort of the grouped borrowers happens.
    """
    per_member = loans.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("funded_amount").cast(TOTAL).alias("funded"),
    )
    order = [F.col("funded").desc_nulls_last(), F.col("member_id").asc()]
    top = per_member.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "member_id", "loans", "funded",
    )


def funded_rollup_state_grade(raw: DataFrame) -> DataFrame:
    """Funded totals by (state, grade), by state, and overall, for rows with a funded amount.

    Amounts are summed as exact decimals (six places, enough for any double
    written to cents) and rounded to cents at the end, so the totals do not
    depend on the order in which partitions are combined.
    """
    funded = raw.where(F.col("funded_amnt").isNotNull() & ~F.isnan("funded_amnt"))
    rolled = funded.rollup("addr_state", "grade").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.col("funded_amnt").try_cast("decimal(24,6)")).alias("funded_exact"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "state_grade").when(F.col("gid") == 1, "state").otherwise("total")
    )
    return rolled.select(
        level.alias("level"), "addr_state", "grade", "loans",
        F.round("funded_exact", 2).cast(TOTAL).alias("funded"),
    )


def duplicate_loan_ids(raw: DataFrame) -> DataFrame:
    """Loan ids on more than one raw row, with their listings and distinct versions.

    Only the ids are shuffled to find repeated ones; just the rows of those
    ids then go through the whole-row comparison (the join to the repeated
    ids is broadcast when adaptive execution measures them small). Whole rows
    compare with NULLs equal and NaN equal to NaN.
    """
    repeated = (
        raw.groupBy("id").agg(F.count(F.lit(1)).alias("listings")).where(F.col("listings") > 1)
    )
    rows = raw.select(*RAW_LOAN_NAMES).join(repeated.select("id"), on="id", how="left_semi")
    versions = rows.groupBy(*RAW_LOAN_NAMES).agg(F.count(F.lit(1)).alias("copies"))
    return versions.groupBy("id").agg(
        F.sum("copies").cast("bigint").alias("listings"),
        F.count(F.lit(1)).alias("versions"),
    )


def late_file_deliveries(lines: DataFrame) -> DataFrame:
    """Per delivered file: business date, deliveries, first and last arrival, delay, lateness.

    The delay in whole days from the business date's midnight to the first
    arrival, rounded down, is the difference between the arrival's date and
    the business date. Arrival times are kept without a time zone, as stored,
    so the result does not depend on the session's zone or its clock changes.
    """
    per_file = lines.groupBy("file_name").agg(
        F.count_distinct("delivered_at").alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    )
    business_date = business_date_of("file_name")
    delay = F.datediff(F.to_date("first_delivered_at"), business_date)
    return per_file.select(
        "file_name",
        business_date.alias("business_date"),
        "deliveries",
        "first_delivered_at",
        "last_delivered_at",
        delay.cast("int").alias("delay_days"),
        (delay > 1).alias("late"),
    )


def business_date_of(file_name) -> Column:
    """The business day in a delivered file's name (accepted_YYYYMMDD_NNNNNNNN.csv)."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    digits = F.regexp_extract(name, r"^accepted_(\d{8})_", 1)
    return F.to_date(F.when(digits != "", digits), "yyyyMMdd")


def score_shift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The largest gap between the distributions of ``loan_score`` in two runs, and the lowest score where it lies.

    ``gap`` is the later run's share of scores up to there less the earlier run's. Scores are
    counted first: there are few different ones, since points are few, so the running sums
    are short however many borrowers are scored. Shares are compared as exact fractions.
    """
    runs = earlier.select("loan_score", F.lit(1).alias("before"), F.lit(0).alias("after")).union(
        later.select("loan_score", F.lit(0), F.lit(1)))
    counts = runs.where(F.col("loan_score").isNotNull()).groupBy("loan_score").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"))
    every = Window.partitionBy()
    upto = Window.orderBy("loan_score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = counts.select(
        "loan_score", F.sum("before").over(every).alias("n"), F.sum("after").over(every).alias("m"),
        F.sum("before").over(upto).cast("decimal(19,0)").alias("i"), F.sum("after").over(upto).cast("decimal(19,0)").alias("j"))
    apart = F.col("j") * F.col("n").cast("decimal(19,0)") - F.col("i") * F.col("m").cast("decimal(19,0)")
    widest = shares.agg(
        F.max("n").alias("n"), F.max("m").alias("m"),
        F.min(F.struct((-F.abs(apart)).alias("width"), "loan_score", apart.alias("apart"))).alias("widest"))
    both = (F.col("n") > 0) & (F.col("m") > 0)
    return widest.select(
        F.coalesce("n", F.lit(0)).alias("earlier_scores"), F.coalesce("m", F.lit(0)).alias("later_scores"),
        F.when(both, F.col("widest.loan_score")).alias("at_score"),
        F.when(both, F.col("widest.apart").cast("double") / F.col("n") / F.col("m")).alias("gap"))
