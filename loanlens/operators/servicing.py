"""Servicing updates to loans: each loan's latest state, and how states move by month.

An update holds a loan's state at one moment. Updates arrive late, twice and
corrected, so order of arrival says nothing: the latest moment counts, and of
the same moment the highest ``update_id``. Updates without a loan id are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# What an update replaces in a raw loan row.
UPDATED_COLUMNS = [
    "loan_status", "total_pymnt", "total_rec_prncp", "total_rec_int", "total_rec_late_fee",
    "last_pymnt_d", "last_pymnt_amnt", "next_pymnt_d",
]


def latest_updates(updates: DataFrame) -> DataFrame:
    """The latest update of every loan, one row per ``loan_id``.

    The aggregate is combined before the shuffle, so a loan with very many
    updates moves one row per task.
    """
    rest = [name for name in updates.columns if name not in ("loan_id", "updated_at", "update_id")]
    latest = updates.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        F.max(F.struct("updated_at", "update_id", *rest)).alias("latest")
    )
    return latest.select("loan_id", "latest.*").select(*updates.columns)


def apply_updates(raw: DataFrame, latest: DataFrame, columns=UPDATED_COLUMNS) -> DataFrame:
    """Raw loan rows with the state of their loan's latest update, NULLs included.

    ``latest`` has one row per loan. Rows of loans without an update stay as they are.
    ``columns`` are those that an update replaces.
    """
    states = latest.select(F.col("loan_id").alias("_loan_id"), F.struct(*columns).alias("_state"))
    joined = raw.join(states, on=F.col("id") == F.col("_loan_id"), how="left")
    updated = F.col("_loan_id").isNotNull()
    return joined.select(*(
        F.when(updated, F.col(f"_state.{name}")).otherwise(F.col(name)).alias(name)
        if name in columns else F.col(name)
        for name in raw.columns
    ))


def state_history(updates: DataFrame) -> DataFrame:
    """When each state of every loan was valid: from its first update up to, but without, that of the next state.

    Of updates of the same loan and moment the one with the highest id counts. An update
    that repeats the state before it, NULLs included, continues that state.
    """
    moments = updates.where(F.col("loan_id").isNotNull()).groupBy("loan_id", "updated_at").agg(
        F.max_by(F.struct(*UPDATED_COLUMNS), "update_id").alias("state"))
    in_order = Window.partitionBy("loan_id").orderBy("updated_at")
    # The first state always begins, even if all its values are NULL.
    before = F.lag(F.struct("state")).over(in_order)
    begun = moments.withColumn("begins", ~before.eqNullSafe(F.struct("state"))).where("begins")
    return begun.select("loan_id", F.col("updated_at").alias("valid_from"),
                        F.lead("updated_at").over(in_order).alias("valid_to"), "state.*")


def states_at(history: DataFrame, moments: DataFrame) -> DataFrame:
    """Each row of ``moments`` (loan_id, moment) with the loan's state at that time, NULL before its first."""
    states = history.withColumnRenamed("loan_id", "_loan_id")
    valid = (F.col("loan_id") == F.col("_loan_id")) & (F.col("valid_from") <= F.col("moment")) & (
        F.col("valid_to").isNull() | (F.col("moment") < F.col("valid_to")))
    return moments.join(states, valid, "left").drop("_loan_id")


# Statuses from good to bad; the first two are equally good.
STATUS_RANKS = {
    "fully paid": 0, "current": 0, "in grace period": 1, "late (16-30 days)": 2, "late (31-120 days)": 3, "charged off": 4,
}
SILENT_DAYS = 60


def status_entries(updates: DataFrame) -> DataFrame:
    """What alerts need of updates: the last status sent for each loan and moment.

    Updates without a loan only say how late it is; the latest of them stays.
    """
    moment = F.when(F.col("loan_id").isNotNull(), F.col("updated_at"))
    return updates.groupBy("loan_id", moment.alias("moment")).agg(
        F.max(F.struct("updated_at", "update_id", "loan_status")).alias("last")).select("loan_id", "last.*")


def status_alerts(entries: DataFrame) -> DataFrame:
    """The first time each loan got worse twice in a row, and the first time it was silent for 60 days.

    Open loans are silent once an update is more than 60 days ahead of their last. An
    unknown status keeps the one before it; a loan that begins with one is current.
    """
    latest = entries.agg(F.max("updated_at")).first()[0]
    in_order = Window.partitionBy("loan_id").orderBy("updated_at")
    status = F.lower("loan_status")
    known = F.when(status.isin(*STATUS_RANKS), status)
    ranks = F.create_map(*(F.lit(x) for pair in STATUS_RANKS.items() for x in pair))
    loans = status_entries(entries.where(F.col("loan_id").isNotNull())).select(
        "loan_id", "updated_at", F.coalesce(F.last(known, ignorenulls=True).over(in_order), F.lit("current")).alias("status"))
    due = F.col("updated_at") + F.expr(f"INTERVAL {SILENT_DAYS} DAYS")
    seen = loans.withColumn("rank", ranks[F.col("status")]).select(
        "loan_id", "updated_at", (F.col("rank") > F.lag("rank").over(in_order)).alias("worse"), due.alias("due"),
        (~F.col("status").isin("fully paid", "charged off") & (due < F.lit(latest and str(latest)).cast("timestamp_ntz"))
         & ~F.coalesce(F.lead("updated_at").over(in_order) <= due, F.lit(False))).alias("silent"))
    twice = F.col("worse") & F.lag("worse").over(in_order)
    return seen.withColumn("twice", twice).groupBy("loan_id").agg(
        F.min(F.when(F.col("twice"), F.col("updated_at"))).alias("worse"),
        F.min(F.when(F.col("silent"), F.col("due"))).alias("silent"),
    ).unpivot("loan_id", ["worse", "silent"], "alert", "alerted_at").where(F.col("alerted_at").isNotNull())


def monthly_collections(updates: DataFrame, loans: DataFrame) -> DataFrame:
    """Principal, interest and late fees received per month, from the running totals in updates of known loans.

    What a loan pays in a month is its total at the end less its total before, or, before its
    first update, less the largest in its raw rows. Unknown amounts count as zero.
    """
    parts = {"principal": "total_rec_prncp", "interest": "total_rec_int", "late_fees": "total_rec_late_fee"}
    amounts = [F.coalesce(F.round(F.col(c).try_cast("decimal(28,6)"), 2), F.lit(0)).cast("decimal(28,2)").alias(name)
               for name, c in parts.items()]
    start = loans.select(F.col("id").alias("loan_id"), *amounts).groupBy("loan_id").agg(
        F.struct(*(F.max(name).alias(name) for name in parts)).alias("start"))
    ends = updates.where(F.col("loan_id").isNotNull()).select(
        "loan_id", F.trunc("updated_at", "month").alias("month"), F.struct("updated_at", "update_id").alias("at"),
        F.struct(*amounts).alias("total"),
    ).groupBy("loan_id", "month").agg(F.max_by("total", "at").alias("total")).join(start, "loan_id")
    before = F.coalesce(F.lag("total").over(Window.partitionBy("loan_id").orderBy("month")), "start")
    paid = ends.withColumn("before", before).select(
        "month", *((F.col(f"total.{name}") - F.col(f"before.{name}")).alias(name) for name in parts))
    return paid.groupBy("month").agg(
        *(F.sum(name).cast("decimal(28,2)").alias(name) for name in parts),
        F.count_if(sum(F.col(name) for name in parts) > 0).alias("paying_loans"))


def status_roll_rates(updates: DataFrame) -> DataFrame:
    """Loans per (month, status at the previous month's end, status at this month's end), and their share.

    A loan keeps its status through months without an update. Those months are
    not written out per loan: loans with the same status over the same span are
    counted first, and only the counts are spread over the span's months.
    """
    monthly = updates.where(F.col("loan_id").isNotNull()).groupBy(
        "loan_id", F.trunc("updated_at", "month").alias("month")
    ).agg(F.max_by(F.lower("loan_status"), F.struct("updated_at", "update_id")).alias("status"))
    by_loan = Window.partitionBy("loan_id").orderBy("month")
    spans = monthly.select(
        "month", "status",
        F.lead("month").over(by_loan).alias("next_month"), F.lead("status").over(by_loan).alias("next_status"),
    ).groupBy("month", "status", "next_month", "next_status").agg(F.count(F.lit(1)).alias("loans"))

    last_month = F.max("month").over(Window.partitionBy())
    first_kept = F.add_months("month", 1)
    last_kept = F.coalesce(F.add_months("next_month", -1), F.col("last_month"))
    unchanged = F.when(first_kept <= last_kept, F.sequence(first_kept, last_kept, F.expr("INTERVAL 1 MONTH")))
    spans = spans.withColumn("last_month", last_month)
    kept = spans.select(
        F.explode(unchanged).alias("month"), F.col("status").alias("from_status"),
        F.col("status").alias("to_status"), "loans",
    )
    moved = spans.where(F.col("next_month").isNotNull()).select(
        F.col("next_month").alias("month"), F.col("status").alias("from_status"),
        F.col("next_status").alias("to_status"), "loans",
    )
    pairs = kept.unionByName(moved).groupBy("month", "from_status", "to_status").agg(F.sum("loans").alias("loans"))
    started = F.sum("loans").over(Window.partitionBy("month", "from_status"))
    return pairs.withColumn("rate", (F.col("loans") / started).cast("double"))
