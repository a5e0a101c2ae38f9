"""Every arm and edge of the ten point rules, the components and the grade cut-offs."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from loanlens.functions import points as P
from loanlens.functions.points import CODED_POLICY, DOCUMENTED_POLICY, PolicyTerms, ScorePolicy
from loanlens.operators import scoring



def evaluate(spark, schema, rows, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_last_payment_points(spark):
    rows = [(D("49.99"), D("100")), (D("50"), D("100")), (D("99.99"), D("100")), (D("100"), D("100")),
            (D("150"), D("100")), (D("150.01"), D("100")), (None, D("100")), (D("10"), None),
            (D("150.03"), D("100.02"))]
    got = evaluate(spark, "p decimal(18,2), i decimal(18,2)", rows, P.last_payment_points("p", "i", CODED_POLICY.terms()))
    assert got == [100, 100, 100, 500, 650, 800, 0, 0, 650]


def test_total_payment_points(spark):
    rows = [(D("500"), D("1000")), (D("499.99"), D("1000")), (D("0"), D("1000")), (None, D("1000")),
            (D("-1"), D("1000")), (D("5"), None), (D("0"), None)]
    got = evaluate(spark, "t decimal(18,2), f decimal(18,2)", rows, P.total_payment_points("t", "f", CODED_POLICY.terms()))
    assert got == [650, 500, 0, 0, None, None, 0]


@pytest.mark.parametrize(
    "rule, many",
    [(P.delinquency_points, 750), (P.public_record_points, 100), (P.bankruptcy_points, 100), (P.enquiry_points, 0)],
)
def test_count_bands(spark, rule, many):
    rows = [(0,), (1,), (2,), (3,), (5,), (6,), (None,), (-1,)]
    got = evaluate(spark, "c int", rows, rule("c", CODED_POLICY.terms()))
    assert got == [800, 250, 250, 100, 100, many, many, None]


def test_loan_status_points(spark):
    statuses = ["Fully Paid", "Does not meet the credit policy. Status:Fully Paid", "CURRENT", "In Grace Period",
                "Late (16-30 days)", "Late (31-120 days)", "Charged Off", "Default", None, "fully paid"]
    got = evaluate(spark, "s string", [(s,) for s in statuses], P.loan_status_points("s", CODED_POLICY.terms()))
    assert got == [800, 800, 500, 250, 100, 100, 0, 0, 0, 800]


def test_home_ownership_points(spark):
    values = ["OWN", "UNKNOWN", "RENT", "MORTGAGE", "ANY", None, "NONE", "OTHER", "own"]
    got = evaluate(spark, "h string", [(v,) for v in values], P.home_ownership_points("h", CODED_POLICY.terms()))
    assert got == [800, 800, 500, 250, 100, 100, None, None, 800]


def test_credit_limit_points(spark):
    funded = ["100", "200", "300", "500", "700", "700.01"]
    rows = [(D(f), D("1000")) for f in funded] + [(D("100"), D("0")), (D("100"), None), (None, D("1000"))]
    got = evaluate(spark, "f decimal(18,2), h decimal(18,2)", rows, P.credit_limit_points("f", "h", CODED_POLICY.terms()))
    assert got == [800, 650, 500, 250, 100, 0, 0, 0, 0]


def test_sub_grade_points(spark):
    rows = [("A", "A1"), ("A", "A2"), ("B", "B2"), ("E", "E5"), ("G", None), ("F", "A1"), ("A", "B1"),
            (None, "A1"), ("a", "a1"), ("H", "H1")]
    got = evaluate(spark, "g string, s string", rows, P.sub_grade_points("g", "s", CODED_POLICY.terms()))
    assert got == [D("800.00"), D("760.00"), D("617.50"), D("80.00"), D("0.00"), D("0.00"), None, None, None, None]


def test_final_grade_edges(spark):
    scores = ["2500.01", "2500", "2000", "1500", "1000", "750.0001", "750", None]
    rows = [(D(s) if s else None,) for s in scores]
    got = evaluate(spark, "s decimal(17,4)", rows, P.final_grade("s", CODED_POLICY.terms()))
    assert got == ["A", "B", "C", "D", "E", "E", "F", None]


POINT_SCHEMA = (
    "member_id string, last_payment_pts int, total_payment_pts int, delinq_pts int, "
    "public_records_pts int, public_bankruptcies_pts int, enq_pts int, loan_status_pts int, "
    "home_pts int, credit_limit_pts int, grade_pts decimal(6,2)"
)

# Ten points per case, and the components, score and grade they give under the coded weights.
WORKED_SCORES = [
    ("best", (800, 650, 800, 800, 800, 800, 800, 800, 800, D("800")), ("290", "1440", "1120", "2850", "A")),
    ("ab_edge", (800, 650, 800, 800, 800, 800, 800, 500, 800, D("100")), ("290", "1440", "770", "2500", "B")),
    ("bc_edge", (500, 650, 250, 800, 800, 800, 500, 500, 650, D("0")), ("230", "1192.5", "577.5", "2000", "C")),
    ("typical", (500, 500, 250, 800, 800, 250, 500, 500, 500, D("585")), ("200", "945", "729.75", "1874.75", "C")),
    ("worst", (100, 500, 100, 100, 100, 0, 0, 100, 0, D("0")), ("120", "135", "35", "290", "F")),
    ("six_delinquencies", (100, 500, 750, 100, 100, 0, 0, 100, 0, D("0")), ("120", "427.5", "35", "582.5", "F")),
    ("ownership_none", (500, 500, 250, 800, 800, 250, 500, None, 500, D("585")), ("200", "945", None, None, None)),
]


def test_worked_scores(spark):
    rows = [(name, *pts) for name, pts, _ in WORKED_SCORES]
    points = spark.createDataFrame(rows, POINT_SCHEMA)
    scored = scoring.apply_score(points, CODED_POLICY.terms()).collect()
    by_name = {r.member_id: r for r in scored}
    for name, _, expected in WORKED_SCORES:
        row = by_name[name]
        got = (row.payment_history_pts, row.defaulters_history_pts, row.financial_health_pts, row.loan_score)
        want = tuple(D(v) if v is not None else None for v in expected[:4])
        assert got == want, name
        assert row.loan_final_grade == expected[4], name


def test_score_types(spark):
    points = spark.createDataFrame([("x", *WORKED_SCORES[0][1])], POINT_SCHEMA)
    scored = scoring.apply_score(points, CODED_POLICY.terms())
    types = dict(scored.dtypes)
    assert types["payment_history_pts"] == "decimal(17,4)"
    assert types["loan_score"] == "decimal(17,4)"
    assert types["loan_final_grade"] == "string"


def test_documented_weights_cannot_reach_a(spark):
    points = spark.createDataFrame([("x", *WORKED_SCORES[0][1])], POINT_SCHEMA)
    row = scoring.apply_score(points, DOCUMENTED_POLICY.terms()).collect()[0]
    assert row.loan_score == D("2325")
    assert row.loan_final_grade == "B"


def test_policy_levels_drive_every_rule(spark):
    cautious = ScorePolicy(policy_name="cautious", unacceptable=0, very_bad=50, bad=200, good=450,
                           very_good=600, excellent=750, cutoff_e=600)
    p = cautious.terms()
    got = evaluate(spark, "c int", [(0,), (1,), (4,), (9,)], P.delinquency_points("c", p))
    assert got == [750, 200, 50, 600]
    got = evaluate(spark, "g string, s string", [("B", "B3")], P.sub_grade_points("g", "s", p))
    assert got == [D("540.00")]


def test_policy_terms_from_struct_match_literals(spark):
    policy = ScorePolicy(policy_name="flat", weight_payment=D("0.34"), weight_default=D("0.33"),
                         weight_financial=D("0.33"), cutoff_a=2400)
    literal = policy.terms()
    df = spark.createDataFrame([(D("150.00"), D("100.00"))], "p decimal(18,2), i decimal(18,2)")
    struct = F.struct(*[getattr(literal, n).alias(n) for n in P.LEVEL_NAMES + P.WEIGHT_NAMES + P.CUTOFF_NAMES])
    with_struct = df.withColumn("policy", struct)
    a = with_struct.select(P.last_payment_points("p", "i", literal)).collect()[0][0]
    b = with_struct.select(P.last_payment_points("p", "i", PolicyTerms.from_struct("policy"))).collect()[0][0]
    assert a == b == 650
