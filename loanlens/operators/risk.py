"""What became of loans: charge-off rates by risk, survival by age, and yearly returns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.values import has_values, is_charged_off, is_fully_paid, money, month_number
from loanlens.operators.cleaning import REPAYMENT_REQUIRED, loans_complete, repair_total_payment

# Measures of a credit report, and whether risk rises (1) or falls (-1) with their value.
RISK_DIRECTIONS = {"credit_score": -1, "debt_to_income": 1, "revolving_utilization": 1}
# Written in place of an unknown debt-to-income.
UNKNOWN_DEBT_TO_INCOME = (999.0, -1.0)

BLOCK = "struct<low:double,high:double,reports:bigint,charged_off:bigint>"


def risk_bands(reports: DataFrame, loans: DataFrame) -> DataFrame:
    """Bands of each credit-report measure whose charge-off rate rises strictly with risk.

    A report counts if a row of its loan was paid or charged off, and is charged off if any
    such row was. Neighbouring values whose rate doesn't rise are pooled until all rates do.
    The result doesn't depend on the order of pooling, so values are pooled in ranges first and
    only what is left of each range comes together. Unknown values form band 0.
    """
    charged = is_charged_off("loan_status")
    outcomes = loans.where(charged | is_fully_paid("loan_status")).groupBy(F.col("id").alias("loan_id")).agg(
        F.max(charged).alias("charged_off"))

    def risk(name: str, direction: int) -> Column:
        value = F.when(~F.isnan(name), F.col(name))
        if name == "debt_to_income":
            value = F.when(~value.isin(*UNKNOWN_DEBT_TO_INCOME), value)
        return value * direction

    measured = reports.join(outcomes, "loan_id").select("charged_off", F.explode(F.array(*(
        F.struct(F.lit(name).alias("measure"), risk(name, way).alias("risk")) for name, way in RISK_DIRECTIONS.items()
    ))).alias("m")).select("m.*", "charged_off")
    values = measured.groupBy("measure", "risk").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if("charged_off").alias("charged_off"))

    ranges = values.where(F.col("risk").isNotNull()).select(
        "measure", F.struct(F.col("risk").alias("low"), F.col("risk").alias("high"), "reports", "charged_off").alias("block"),
    ).repartitionByRange("measure", "block").withColumn("range", F.spark_partition_id())
    pooled = ranges.groupBy("measure", "range").agg(_pooled("block").alias("blocks")).select(
        "measure", F.explode("blocks").alias("block"))
    bands = pooled.groupBy("measure").agg(_pooled("block").alias("blocks")).select(
        "measure", F.posexplode("blocks").alias("place", "block"))

    falling = F.col("measure").isin(*(name for name, way in RISK_DIRECTIONS.items() if way < 0))
    known = bands.select(
        "measure", (F.col("place") + 1).alias("band"),
        F.when(falling, -F.col("block.high")).otherwise(F.col("block.low")).alias("from_value"),
        F.when(falling, -F.col("block.low")).otherwise(F.col("block.high")).alias("to_value"),
        "block.reports", "block.charged_off")
    nothing = F.lit(None).cast("double")
    unknown = values.where(F.col("risk").isNull()).select(
        "measure", F.lit(0), nothing, nothing, "reports", "charged_off")
    return known.union(unknown).withColumn("charge_off_rate", (F.col("charged_off") / F.col("reports")).cast("double"))


def _pooled(block: str) -> Column:
    """The blocks of a group in order of risk, pooled until the charge-off rate rises from each to the next."""

    def times(a: Column, b: Column) -> Column:
        return a.cast("decimal(19,0)") * b.cast("decimal(19,0)")

    def take_in(state: Column, below: Column) -> Column:
        top = state["top"]
        falls = times(below["charged_off"], top["reports"]) >= times(top["charged_off"], below["reports"])
        joined = F.struct(
            below["low"].alias("low"), top["high"].alias("high"), (below["reports"] + top["reports"]).alias("reports"),
            (below["charged_off"] + top["charged_off"]).alias("charged_off"))
        return F.when(state["open"] & falls, F.struct(
            joined.alias("top"), (state["taken"] + 1).alias("taken"), F.lit(True).alias("open"),
        )).otherwise(F.struct(top.alias("top"), state["taken"].alias("taken"), F.lit(False).alias("open")))

    def add(done: Column, new: Column) -> Column:
        found = F.aggregate(F.reverse(done), F.struct(
            new.alias("top"), F.lit(0).alias("taken"), F.lit(True).alias("open")), take_in)
        return F.concat(F.slice(done, F.lit(1), F.size(done) - found["taken"]), F.array(found["top"]))

    return F.aggregate(F.array_sort(F.collect_list(block)), F.array().cast(f"array<{BLOCK}>"), add)


def charge_off_survival(loans: DataFrame, as_of: str) -> DataFrame:
    """Per grade and age in months, the share of loans not charged off by then.

    An ended loan has the age of its last payment, an open one its age at ``as_of``; until
    then each counts as at risk. Loans are counted per age first, so the running sums go over
    the months of a grade, not over its loans.
    """
    charged, now = is_charged_off("loan_status"), datetime.fromisoformat(as_of)
    end = F.when(charged | is_fully_paid("loan_status"), month_number("last_pymnt_d")).otherwise(12 * now.year + now.month - 1)
    ages = loans.select("grade", (end - month_number("issue_d")).alias("age"), charged.alias("charged")).where(
        F.col("age") >= 0).groupBy("grade", "age").agg(
            F.count(F.lit(1)).alias("loans"), F.count_if("charged").alias("charged_off"))
    by_age = Window.partitionBy("grade").orderBy("age")
    at_risk = F.sum("loans").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = 1 - F.col("charged_off") / F.col("at_risk")
    return ages.withColumn("at_risk", at_risk).select(
        "grade", "age", "at_risk", "charged_off", F.product(left).over(by_age).alias("survival"))


def loan_yield(keyed: DataFrame) -> DataFrame:
    """The yearly return of every ended loan whose terms and payments are complete.

    The funded amount goes out in the issue month; the last payment comes in its month and
    the rest of the total in equal parts in the months between, or with the last payment if
    there are none. NULL where no return exists or a month is unknown.
    """
    ended = loans_complete(keyed).where(is_charged_off("loan_status") | is_fully_paid("loan_status"))
    amounts = {name: money(name) for name in REPAYMENT_REQUIRED}
    total = repair_total_payment(*(amounts[name] for name in (
        "total_pymnt", "total_rec_prncp", "total_rec_int", "total_rec_late_fee")))
    rows = ended.where(has_values(ended, REPAYMENT_REQUIRED)).select(
        F.col("id").alias("loan_id"), "member_id", money("funded_amnt").alias("funded_amount"),
        total.alias("total_payment_received"), amounts["last_pymnt_amnt"].alias("last_payment"),
        (month_number("last_pymnt_d") - month_number("issue_d")).alias("months"),
    ).where(F.col("total_payment_received") != 0)
    solvable = (F.col("months") >= 1) & (F.col("funded_amount") > 0) & (F.col("total_payment_received") > 0) & (
        F.col("last_payment") >= 0)
    return rows.select(
        "loan_id", "member_id", "funded_amount", "total_payment_received", "months",
        F.when(solvable, _yearly_return(*(F.col(c).cast("double") for c in (
            "funded_amount", "total_payment_received", "last_payment", "months")))).alias("yearly_return"))


def _yearly_return(funded: Column, total: Column, last: Column, months: Column) -> Column:
    """The return at which the payments are worth ``funded``, by halving a range of monthly discounts in logs."""
    between = months - 1
    last = F.when(between > 0, F.least(last, total)).otherwise(total)
    each = F.when(between > 0, (total - last) / between).otherwise(0.0)

    def worth(x: Column) -> Column:
        parts = F.when(x == 0, between).otherwise(F.exp(x) * F.expm1(between * x) / F.expm1(x))
        return each * parts + last * F.exp(months * x)

    def halve(span: Column, _: Column) -> Column:
        middle = (span["low"] + span["high"]) / 2
        return F.when(worth(middle) < funded, F.struct(middle.alias("low"), span["high"].alias("high"))).otherwise(
            F.struct(span["low"].alias("low"), middle.alias("high")))

    # Amounts of up to 18 digits need discounts within e^-50 and e^50.
    found = F.aggregate(F.sequence(F.lit(1), F.lit(64)), F.struct(F.lit(-50.0).alias("low"), F.lit(50.0).alias("high")), halve)
    return F.expm1(-12 * found["low"])
