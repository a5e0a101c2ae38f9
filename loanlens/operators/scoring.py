"""Borrower scoring: ten point rules, three weighted components, score and grade.

Plan shape
----------
1. Loans lose listed borrowers with one ``left_anti`` join on ``member_id``
   (the optimizer would push the anti join down to the loans anyway).
2. Repayments join the kept loans on ``loan_id`` (payment history).
3. The result joins delinquencies, record details and customers on
   ``member_id``. Because the payment side already holds only kept borrowers,
   these inner joins drop excluded borrowers too, so no other table needs its
   own anti join, and the hot borrower (whose key is always repeated, hence
   excluded) never fans out in a join. All three joins share one
   partitioning on ``member_id``.

Every borrower that survives the exclusion has exactly one raw row (the
record details hold one row per raw row, and any key with two is repeated),
so each of those tables has at most one row per kept borrower. That is also
why the loan columns the financial-health rules need can be carried from the
loans joined in step 2 instead of joining loans a second time.

This join plan serves tables of any origin, such as published ones. When all
tables come from one raw extract, ``LoanData.scoring_inputs`` reads the same
values straight from each kept borrower's single raw row instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import points as P
from loanlens.functions.points import CODED_POLICY, PolicyTerms, ScorePolicy
from loanlens.operators.exclusion import exclude

POINT_COLUMNS = [
    "last_payment_pts", "total_payment_pts", "delinq_pts", "public_records_pts",
    "public_bankruptcies_pts", "enq_pts", "loan_status_pts", "home_pts",
    "credit_limit_pts", "grade_pts",
]


def payment_inputs(repayments: DataFrame, loans: DataFrame, excluded: DataFrame) -> DataFrame:
    """Repayments joined on ``loan_id`` to the loans of kept borrowers."""
    kept_loans = exclude(loans, excluded).select(
        "loan_id", "member_id", "monthly_installment", "funded_amount", "loan_status"
    )
    return repayments.select(
        "loan_id", "last_payment_amount", "total_payment_received"
    ).join(kept_loans, on="loan_id", how="inner")


def history_inputs(loans: DataFrame, repayments: DataFrame, delinquencies: DataFrame,
                   details: DataFrame, excluded: DataFrame,
                   without_delinquency: bool = False) -> DataFrame:
    """Payment and credit-history rule inputs for kept borrowers with a delinquency record.

    Borrowers absent from the delinquency extract get no row, as the rules
    define. With ``without_delinquency`` they are kept instead, with zero
    delinquencies (the extract only lists borrowers with at least one).
    """
    payment = payment_inputs(repayments, loans, excluded).drop("loan_id")
    delinquent = delinquencies.select("member_id", "delinq_2yrs")
    if without_delinquency:
        joined = payment.join(delinquent, on="member_id", how="left").withColumn(
            "delinq_2yrs", F.coalesce(F.col("delinq_2yrs"), F.lit(0))
        )
    else:
        joined = payment.join(delinquent, on="member_id", how="inner")
    return joined.join(
        details.select("member_id", "pub_rec", "pub_rec_bankruptcies", "inq_last_6mths"),
        on="member_id", how="inner",
    )


def scoring_inputs(loans: DataFrame, repayments: DataFrame, delinquencies: DataFrame,
                   details: DataFrame, customers: DataFrame, excluded: DataFrame,
                   without_delinquency: bool = False) -> DataFrame:
    """Every value the ten rules read, one row per scored borrower."""
    history = history_inputs(loans, repayments, delinquencies, details, excluded, without_delinquency)
    return history.join(
        customers.select(
            "member_id", "home_ownership", "total_high_credit_limit", "grade",
            "sub_grade", "address_state",
        ),
        on="member_id", how="inner",
    )


def _named(pairs, named: bool) -> list:
    return [c.alias(name) if named else c for name, c in pairs]


def payment_points(p: PolicyTerms, named: bool = True) -> list:
    """Last-payment and total-payment points."""
    return _named([
        ("last_payment_pts", P.last_payment_points("last_payment_amount", "monthly_installment", p)),
        ("total_payment_pts", P.total_payment_points("total_payment_received", "funded_amount", p)),
    ], named)


def history_points(p: PolicyTerms, named: bool = True) -> list:
    """Delinquency, public-record, bankruptcy and enquiry points."""
    return _named([
        ("delinq_pts", P.delinquency_points("delinq_2yrs", p)),
        ("public_records_pts", P.public_record_points("pub_rec", p)),
        ("public_bankruptcies_pts", P.bankruptcy_points("pub_rec_bankruptcies", p)),
        ("enq_pts", P.enquiry_points("inq_last_6mths", p)),
    ], named)


def health_points(p: PolicyTerms, named: bool = True) -> list:
    """Loan-status, home-ownership, credit-limit and grade points."""
    return _named([
        ("loan_status_pts", P.loan_status_points("loan_status", p)),
        ("home_pts", P.home_ownership_points("home_ownership", p)),
        ("credit_limit_pts", P.credit_limit_points("funded_amount", "total_high_credit_limit", p)),
        ("grade_pts", P.sub_grade_points("grade", "sub_grade", p)),
    ], named)


def join_payment_history(repayments, loans, excluded, policy: ScorePolicy = CODED_POLICY) -> DataFrame:
    """Payment points per joined repayment and kept loan (one per borrower)."""
    p = policy.terms()
    return payment_inputs(repayments, loans, excluded).select("member_id", *payment_points(p))


def join_default_history(inputs: DataFrame, policy: ScorePolicy = CODED_POLICY) -> DataFrame:
    """Payment and credit-history points for borrowers with a delinquency record."""
    p = policy.terms()
    return inputs.select("member_id", *payment_points(p), *history_points(p))


def join_financial_health(inputs: DataFrame, policy: ScorePolicy = CODED_POLICY) -> DataFrame:
    """All ten points per scored borrower."""
    p = policy.terms()
    return inputs.select("member_id", *payment_points(p), *history_points(p), *health_points(p))


def components(p: PolicyTerms) -> list:
    """The three weighted components, from the ten point columns."""
    return [
        P.weighted(p.weight_payment, F.col("last_payment_pts"), F.col("total_payment_pts"))
        .alias("payment_history_pts"),
        P.weighted(p.weight_default, F.col("delinq_pts"), F.col("public_records_pts"),
                   F.col("public_bankruptcies_pts"), F.col("enq_pts"))
        .alias("defaulters_history_pts"),
        P.weighted(p.weight_financial, F.col("loan_status_pts"), F.col("home_pts"),
                   F.col("credit_limit_pts"), F.col("grade_pts"))
        .alias("financial_health_pts"),
    ]


def score_expression(p: PolicyTerms) -> Column:
    """The loan score as one expression over the rule inputs (points inlined)."""
    pay = payment_points(p, named=False)
    hist = history_points(p, named=False)
    health = health_points(p, named=False)
    total = (
        P.weighted(p.weight_payment, *pay)
        + P.weighted(p.weight_default, *hist)
        + P.weighted(p.weight_financial, *health)
    )
    return total.cast("decimal(17,4)")


def grade_expression(p: PolicyTerms) -> Column:
    """The final grade as one expression over the rule inputs."""
    return P.final_grade(score_expression(p), p)


def score_columns(p: PolicyTerms, keep=("member_id",)) -> list:
    """Columns turning the ten points into components, a score and a grade.

    Returned as three projection stages so that each expression is written once.
    """
    total = (
        F.col("payment_history_pts") + F.col("defaulters_history_pts") + F.col("financial_health_pts")
    ).cast("decimal(17,4)")
    return [
        [*keep, *components(p)],
        [*keep, "payment_history_pts", "defaulters_history_pts", "financial_health_pts",
         total.alias("loan_score")],
        [*keep, "payment_history_pts", "defaulters_history_pts", "financial_health_pts",
         "loan_score", P.final_grade("loan_score", p).alias("loan_final_grade")],
    ]


def apply_score(points: DataFrame, p: PolicyTerms, keep=("member_id",)) -> DataFrame:
    """Components, score and grade from a frame of the ten point columns."""
    df = points
    for stage in score_columns(p, keep):
        df = df.select(*stage)
    return df


def score_members(inputs: DataFrame, policy: ScorePolicy = CODED_POLICY, keep=("member_id",)) -> DataFrame:
    """Components, loan score and final grade per scored borrower under one policy."""
    p = policy.terms()
    pts = inputs.select(*keep, *payment_points(p), *history_points(p), *health_points(p))
    return apply_score(pts, p, keep)


def score_reasons(inputs: DataFrame, kept: int = 4, policy: ScorePolicy = CODED_POLICY) -> DataFrame:
    """The rules that cost each scored borrower most, costliest first, and what all rules cost together.

    A rule costs its weight times what it could give more than it gave. Unknown points count
    as none given.
    """
    p = policy.terms()
    weights = [p.weight_payment] * 2 + [p.weight_default] * 4 + [p.weight_financial] * 4
    points = inputs.select("member_id", *payment_points(p), *history_points(p), *health_points(p))
    # Only the total received can't reach the best level.
    most = {name: p.very_good if name == "total_payment_pts" else p.excellent for name in POINT_COLUMNS}
    costs = F.array(*(
        F.struct((-weight * (most[name] - F.coalesce(name, F.lit(0)))).cast("decimal(17,4)").alias("gain"),
                 F.lit(place).alias("place"), F.lit(name).alias("rule"))
        for place, (name, weight) in enumerate(zip(POINT_COLUMNS, weights))))
    scored = apply_score(points.withColumn("costs", costs), p, keep=("member_id", "costs"))
    costly = F.array_sort(F.filter("costs", lambda c: c["gain"] < 0))
    lost = F.aggregate("costs", F.lit(0).cast("decimal(17,4)"), lambda s, c: (s - c["gain"]).cast("decimal(17,4)"))
    return scored.select(
        "member_id", "loan_score", "loan_final_grade",
        F.slice(F.transform(costly, lambda c: c["rule"]), 1, kept).alias("reasons"), lost.alias("points_lost"))


def score_component_table(inputs: DataFrame, policy: ScorePolicy = CODED_POLICY) -> DataFrame:
    """The three weighted components per scored borrower."""
    p = policy.terms()
    pts = inputs.select("member_id", *payment_points(p), *history_points(p), *health_points(p))
    return pts.select("member_id", *components(p))


def score_every_policy(inputs: DataFrame, policies: DataFrame) -> DataFrame:
    """(policy_name, member_id, loan_score, loan_final_grade) for every stored policy.

    The result pairs each borrower with each policy by definition, so the two are
    joined without a key; Spark sends the smaller table to the other's partitions.
    """
    terms = [F.col("policy_name"), *(F.col(n).cast("int").alias(n) for n in P.LEVEL_NAMES + P.CUTOFF_NAMES),
             *(F.col(n).cast("decimal(5,2)").alias(n) for n in P.WEIGHT_NAMES)]
    p = PolicyTerms.from_struct("policy")
    paired = inputs.crossJoin(policies.select(F.struct(*terms).alias("policy")))
    pts = paired.select(
        F.col("policy.policy_name").alias("policy_name"), "member_id", "policy",
        *payment_points(p), *history_points(p), *health_points(p),
    )
    scored = apply_score(pts, p, keep=("policy_name", "member_id", "policy"))
    return scored.select("policy_name", "member_id", "loan_score", "loan_final_grade")
