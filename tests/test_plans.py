"""Plan shape: no Python in the hot path, filters at the scan, no pairing of all rows."""

from __future__ import annotations

import pytest

from loanlens.plans import queries
from tests.helpers import rows_of

PLAN_CHECKED = [
    "score_components", "policy_grade_changes", "exclusion_impact",
    "duplicate_loan_ids", "clean_customers", "cleaning_row_counts", "top_borrowers_by_funded",
    "consolidated_view", "funded_rollup_state_grade", "delinquent_members", "credit_limit_points",
]


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_no_python_and_no_cartesian(spark, small_dir, name):
    plan = executed_plan(getattr(queries, name)(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, marker


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = queries.delinquent_members(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "emp_title" in scan  # the key's attributes are read
    assert "desc" not in scan.split("ReadSchema")[1]  # the long free text is never read


def test_rows_of_repeated_keys_are_combined_before_the_shuffle(spark):
    from loanlens.operators.exclusion import single_rows

    table = spark.range(0, 1000, 1, 4).selectExpr("if(id < 990, 'hot', concat('k', id)) AS member_id", "id", "null AS none")
    kept = single_rows(table)
    assert kept.columns == table.columns
    assert sorted((r.member_id, r.id) for r in kept.collect()) == [(f"k{i}", i) for i in range(990, 1000)]
    plan = executed_plan(kept)
    assert "partial_count" in plan and plan.count("Exchange") >= 1


def shuffled_columns(df) -> list[dict[str, str]]:
    """Names and types of what each shuffle of the plan moves where no table is small enough to broadcast."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: df.sparkSession.conf.get(name) for name in settings}

    def walk(node):
        if node.nodeName() == "Exchange":
            columns = [node.output().apply(i) for i in range(node.output().size())]
            yield {column.name(): column.dataType().simpleString() for column in columns}
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    try:
        for name, value in settings.items():
            df.sparkSession.conf.set(name, value)
        return list(walk(df.select("*")._jdf.queryExecution().executedPlan()))
    finally:
        for name, value in before.items():
            df.sparkSession.conf.set(name, value)


def test_payments_meet_loan_states_as_two_amounts(spark, tiny_dir):
    from loanlens.operators.servicing import latest_updates
    from loanlens.plans.datasets import LoanData
    from loanlens.plans.refresh import Arrivals

    arrivals = Arrivals.load(spark, tiny_dir)
    data = LoanData(arrivals.records, arrivals.exclusions, states=latest_updates(arrivals.updates))
    moved = shuffled_columns(data.scoring_inputs)
    assert {"id", "last_payment_amount", "total_payment_received"} in [set(columns) for columns in moved]
    assert not any("total_rec_prncp" in columns for columns in moved)
    expected = data.repayments.selectExpr("loan_id", "last_payment_amount", "total_payment_received")
    assert rows_of(data.payments) == rows_of(expected)


def test_drift_moves_borrower_keys_at_half_their_length(spark):
    from loanlens.operators.reports import score_drift

    run = spark.range(3).selectExpr("sha2(string(id), 256) AS member_id", "1.0 AS loan_score", "'F' AS loan_final_grade")
    moved = shuffled_columns(score_drift(run, run))
    assert moved and all(columns["member_id"] == "binary" for columns in moved)


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_single_listing_inputs_equal_joined_tables(spark, request, sample):
    from loanlens.plans.datasets import LoanData
    from tests.helpers import rows_of

    data = LoanData.load(spark, request.getfixturevalue(sample))
    joined = data.joined_scoring_inputs()
    columns = sorted(joined.columns)
    assert sorted(data.scoring_inputs.columns) == columns
    assert rows_of(data.scoring_inputs.select(*columns)) == rows_of(joined.select(*columns))


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_single_listing_consolidation_equals_joined_tables(spark, request, sample):
    from loanlens.operators import reports
    from loanlens.plans.datasets import LoanData
    from tests.helpers import rows_of

    data = LoanData.load(spark, request.getfixturevalue(sample))
    deduped = data.deduped
    joined = reports.consolidated_loans(
        data.loans, data.repayments, deduped["customers_new"], deduped["delinquencies_new"],
        deduped["record_details_new"], data.excluded,
    )
    assert data.consolidated.columns == joined.columns
    assert rows_of(data.consolidated) == rows_of(joined)


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_single_row_deduped_tables_equal_anti_joins(spark, request, sample):
    from loanlens.plans.datasets import LoanData
    from tests.helpers import rows_of

    data = LoanData.load(spark, request.getfixturevalue(sample))
    joined = data.joined_deduped()
    for name, table in data.deduped.items():
        assert table.columns == joined[name].columns, name
        assert rows_of(table) == rows_of(joined[name]), name
