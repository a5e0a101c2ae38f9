"""Scoring policy and the ten point rules.

A policy names six point levels, three component weights and five grade
cut-offs. Every rule arm yields a level *by name*, so changing a level changes
every rule that uses it. Rules are plain ``CASE WHEN`` chains over exact
decimals: the first matching arm wins, and a value no arm matches gives NULL.

Levels can be literals (one fixed policy) or columns (many policies evaluated
side by side), so the same rule code serves both.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.values import col
from loanlens.schemas import POINTS_DECIMAL, SCORE_DECIMAL

LEVEL_NAMES = ("unacceptable", "very_bad", "bad", "good", "very_good", "excellent")
WEIGHT_NAMES = ("weight_payment", "weight_default", "weight_financial")
CUTOFF_NAMES = ("cutoff_a", "cutoff_b", "cutoff_c", "cutoff_d", "cutoff_e")


@dataclass(frozen=True)
class ScorePolicy:
    """Point levels, component weights and grade cut-offs of one scoring policy."""

    policy_name: str = "coded"
    unacceptable: int = 0
    very_bad: int = 100
    bad: int = 250
    good: int = 500
    very_good: int = 650
    excellent: int = 800
    weight_payment: Decimal = Decimal("0.20")
    weight_default: Decimal = Decimal("0.45")
    weight_financial: Decimal = Decimal("0.35")
    cutoff_a: int = 2500
    cutoff_b: int = 2000
    cutoff_c: int = 1500
    cutoff_d: int = 1000
    cutoff_e: int = 750

    def terms(self) -> PolicyTerms:
        """The policy as literal columns."""
        values = {f.name: getattr(self, f.name) for f in fields(self) if f.name != "policy_name"}
        return PolicyTerms({
            name: F.lit(value).cast("decimal(5,2)") if name in WEIGHT_NAMES else F.lit(value)
            for name, value in values.items()
        })

    @classmethod
    def from_row(cls, row) -> ScorePolicy:
        data = row.asDict()
        return cls(**{f.name: data[f.name] for f in fields(cls)})


# The default policy ('coded'): payment history 20%, default history 45%,
# financial health 35%, with the levels and cut-offs above.
CODED_POLICY = ScorePolicy()
# The alternative weighting ('documented') that puts payment history first:
# payment 50%, default history 20%, financial health 30%; levels and cut-offs
# as the default.
DOCUMENTED_POLICY = ScorePolicy(
    policy_name="documented",
    weight_payment=Decimal("0.50"),
    weight_default=Decimal("0.20"),
    weight_financial=Decimal("0.30"),
)


class PolicyTerms:
    """Policy values as Spark columns, looked up by name."""

    def __init__(self, terms: dict[str, Column]):
        self._terms = terms

    def __getattr__(self, name: str) -> Column:
        try:
            return self._terms[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    @classmethod
    def from_struct(cls, struct_col: str) -> PolicyTerms:
        """Policy values read from the fields of a struct column."""
        names = LEVEL_NAMES + WEIGHT_NAMES + CUTOFF_NAMES
        return cls({name: F.col(f"{struct_col}.{name}") for name in names})


def _count_band(count: Column, p: PolicyTerms, many_or_missing: Column) -> Column:
    return (
        F.when(count == 0, p.excellent)
        .when(count.between(1, 2), p.bad)
        .when(count.between(3, 5), p.very_bad)
        .when((count > 5) | count.isNull(), many_or_missing)
    )


def last_payment_points(payment, installment, p: PolicyTerms) -> Column:
    """Last payment against the monthly installment; NULL input gives unacceptable."""
    pay, inst = col(payment), col(installment)
    return (
        F.when(pay < inst, p.very_bad)
        .when(pay == inst, p.good)
        .when(pay <= inst * F.lit(Decimal("1.5")), p.very_good)
        .when(pay > inst * F.lit(Decimal("1.5")), p.excellent)
        .otherwise(p.unacceptable)
    )


def total_payment_points(total, funded, p: PolicyTerms) -> Column:
    """Total received against the funded amount; negative totals match no arm."""
    t, f = col(total), col(funded)
    half = f * F.lit(Decimal("0.5"))
    return (
        F.when(t >= half, p.very_good)
        .when((t < half) & (t > 0), p.good)
        .when((t == 0) | t.isNull(), p.unacceptable)
    )


def delinquency_points(delinq_2yrs, p: PolicyTerms) -> Column:
    """Delinquencies in two years. More than five, or unknown, yields the E grade
    cut-off rather than a point level: that is how the rule is defined."""
    return _count_band(col(delinq_2yrs), p, p.cutoff_e)


def public_record_points(pub_rec, p: PolicyTerms) -> Column:
    """Derogatory public records; more than five, or unknown, is very bad."""
    return _count_band(col(pub_rec), p, p.very_bad)


def bankruptcy_points(pub_rec_bankruptcies, p: PolicyTerms) -> Column:
    """Public bankruptcies; more than five, or unknown, is very bad."""
    return _count_band(col(pub_rec_bankruptcies), p, p.very_bad)


def enquiry_points(inq_last_6mths, p: PolicyTerms) -> Column:
    """Credit enquiries in six months; more than five, or unknown, is unacceptable."""
    return _count_band(col(inq_last_6mths), p, p.unacceptable)


def loan_status_points(loan_status, p: PolicyTerms) -> Column:
    """Case-insensitive containment on the status text; anything else is unacceptable."""
    s = F.lower(col(loan_status))
    return (
        F.when(s.contains("fully paid"), p.excellent)
        .when(s.contains("current"), p.good)
        .when(s.contains("in grace period"), p.bad)
        .when(s.contains("late (16-30 days)") | s.contains("late (31-120 days)"), p.very_bad)
        .otherwise(p.unacceptable)
    )


def home_ownership_points(home_ownership, p: PolicyTerms) -> Column:
    """Case-insensitive suffix match, so 'UNKNOWN' counts as own; 'NONE' matches nothing."""
    h = F.lower(col(home_ownership))
    return (
        F.when(h.endswith("own"), p.excellent)
        .when(h.endswith("rent"), p.good)
        .when(h.endswith("mortgage"), p.bad)
        .when(h.endswith("any") | h.isNull(), p.very_bad)
    )


# Share of the high credit limit that each band allows, from the best band down.
CREDIT_LIMIT_SHARES = (
    ("excellent", Decimal("0.10")),
    ("very_good", Decimal("0.20")),
    ("good", Decimal("0.30")),
    ("bad", Decimal("0.50")),
    ("very_bad", Decimal("0.70")),
)


def credit_limit_points(funded, credit_limit, p: PolicyTerms) -> Column:
    """Funded amount as a share of the high credit limit, compared by multiplying
    the limit so no division is needed; NULL input gives unacceptable."""
    f, h = col(funded), col(credit_limit)
    expr = None
    for level, share in CREDIT_LIMIT_SHARES:
        cond = f <= h * F.lit(share)
        value = getattr(p, level)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(p.unacceptable)


# Grade letter and the point level it earns at sub-grade 1.
GRADE_BASE_LEVELS = (("A", "excellent"), ("B", "very_good"), ("C", "good"), ("D", "bad"), ("E", "very_bad"))
# Factor applied for sub-grades 1 to 5 of a grade.
SUB_GRADE_FACTORS = (Decimal("1.00"), Decimal("0.95"), Decimal("0.90"), Decimal("0.85"), Decimal("0.80"))
# Grades that earn the unacceptable level whatever the sub-grade.
UNACCEPTABLE_GRADES = ("F", "G")


def sub_grade_points(grade, sub_grade, p: PolicyTerms) -> Column:
    """Base points of the grade times the sub-grade factor, as decimal(6,2).

    Case-sensitive; a sub-grade not of the grade, or an unknown grade, gives NULL.
    """
    g, s = col(grade), col(sub_grade)
    expr = None
    for letter, level in GRADE_BASE_LEVELS:
        for number, factor in enumerate(SUB_GRADE_FACTORS, start=1):
            cond = (g == letter) & (s == f"{letter}{number}")
            value = getattr(p, level) * F.lit(factor)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    expr = expr.when(g.isin(*UNACCEPTABLE_GRADES), p.unacceptable * F.lit(Decimal("1.00")))
    return expr.cast(POINTS_DECIMAL)


def weighted(weight: Column, *points: Column) -> Column:
    """weight x (sum of points) as exact decimal(17,4); any NULL point gives NULL."""
    total = points[0]
    for pt in points[1:]:
        total = total + pt
    return (weight * total).cast(SCORE_DECIMAL)


def final_grade(score, p: PolicyTerms) -> Column:
    """Letter grade of a score: A above cutoff_a ... E above cutoff_e, else F; NULL stays NULL."""
    s = col(score)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s > p.cutoff_a, "A")
        .when(s > p.cutoff_b, "B")
        .when(s > p.cutoff_c, "C")
        .when(s > p.cutoff_d, "D")
        .when(s > p.cutoff_e, "E")
        .otherwise("F")
    )
