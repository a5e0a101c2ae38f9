"""Risk bands, survival, returns, histories, alerts and incremental scores against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict
from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanlens.operators import borrowers, reports, risk, scoring, servicing
from loanlens.plans import queries, refresh
from loanlens.plans.datasets import LoanData
from loanlens.schemas import LOAN_UPDATES_DDL
from loanlens.sources.tables import read_credit_reports, read_loan_records, read_loan_updates
from loanlens.streaming import loan_updates as streams
from tests.helpers import rows_of

SAMPLES = pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])


@SAMPLES
def test_risk_bands_equal_pooling_one_by_one(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    outcomes = defaultdict(bool)
    for row in read_loan_records(spark, data_dir).select("id", "loan_status").collect():
        status = (row.loan_status or "").lower()
        if "fully paid" in status or "charged off" in status:
            outcomes[row.id] |= "charged off" in status
    expected = {}
    reports_ = [r for r in read_credit_reports(spark, data_dir).collect() if r.loan_id in outcomes]
    for name, way in (("credit_score", -1), ("debt_to_income", 1), ("revolving_utilization", 1)):
        values, unknown = defaultdict(lambda: [0, 0]), [0, 0]
        for r in reports_:
            value = r[name]
            missing = value is None or value != value or (name == "debt_to_income" and value in (999, -1))
            counts = unknown if missing else values[value]
            counts[0] += 1
            counts[1] += outcomes[r.loan_id]
        stack = []
        for value in sorted(values, key=lambda v: v * way):
            stack.append([value, value, *values[value]])
            while len(stack) > 1 and Fraction(stack[-1][3], stack[-1][2]) <= Fraction(stack[-2][3], stack[-2][2]):
                a, b = stack.pop(), stack.pop()
                stack.append([min(a[0], b[0]), max(a[1], b[1]), a[2] + b[2], a[3] + b[3]])
        expected |= {(name, i): tuple(block) for i, block in enumerate(stack, 1)}
        if unknown[0]:
            expected[name, 0] = (None, None, *unknown)
    found = {(r.measure, r.band): (r.from_value, r.to_value, r.reports, r.charged_off)
             for r in queries.report_risk_bands(spark, data_dir).collect()}
    assert found == expected


def test_survival_equals_a_hand_worked_table(spark):
    # Made-up loans: ages 1 (charged off), 2 (paid), 2 (charged off), 3 (open), and some without a usable month.
    loans = spark.createDataFrame([
        ("A", "Charged Off", "Jan-2019", "Feb-2019"), ("A", "FULLY PAID", "Jan-2019", "Mar-2019"),
        ("A", "charged off", "Jan-2019", "Mar-2019"), ("A", None, "Jan-2019", None), ("A", "Current", "Jan-19", None),
        ("A", "Fully Paid", "Jan-2019", "0.0"), ("A", "Current", "May-2019", None), (None, "Current", "Apr-2019", "x"),
        ("A", "Current", "jan-2019", None), ("A", "Current", "Jan-2019\n", None),
    ], "grade string, loan_status string, issue_d string, last_pymnt_d string")
    found = {(r.grade, r.age): (r.at_risk, r.charged_off, round(r.survival, 9))
             for r in risk.charge_off_survival(loans, "2019-04-10 00:00:00").collect()}
    assert found == {("A", 1): (4, 1, 0.75), ("A", 2): (3, 1, 0.5), ("A", 3): (1, 0, 0.5), (None, 0): (1, 0, 1.0)}


@SAMPLES
def test_payments_are_worth_the_loan_at_its_return(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    raw = {(r.id, r.last_pymnt_amnt) for r in read_loan_records(spark, data_dir).select("id", "last_pymnt_amnt").collect()}
    last = defaultdict(list)
    for loan_id, amount in raw:
        last[loan_id].append(amount)
    solved = 0
    for row in queries.loan_yield(spark, data_dir).collect():
        if row.yearly_return is None:
            assert (row.months or 0) < 1 or row.funded_amount <= 0 or row.total_payment_received <= 0 or min(
                a for a in last[row.loan_id] if a is not None) < 0
        elif len(last[row.loan_id]) == 1:
            total, months = float(row.total_payment_received), row.months
            final = min(last[row.loan_id][0], total) if months > 1 else total
            payments = [(total - final) / (months - 1)] * (months - 1) + [final] if months > 1 else [final]
            worth = sum(p * (1 + row.yearly_return) ** (-k / 12) for k, p in enumerate(payments, 1))
            # Close to a total loss, doubles are too coarse for a return that is right to the cent.
            coarse = float(row.funded_amount) * months / 12 * 2.3e-16 / (1 + row.yearly_return)
            assert worth == pytest.approx(float(row.funded_amount), abs=0.01 + coarse)
            solved += 1
    assert solved > 10


def test_states_are_looked_up_at_any_moment(spark, small_dir):
    updates = read_loan_updates(spark, small_dir)
    history = servicing.state_history(updates)
    for moment in ("2019-03-01 12:00:00", "2019-08-15 00:00:00", "2018-01-01 00:00:00"):
        at = F.lit(moment).cast("timestamp_ntz")
        asked = updates.where("loan_id is not null").select("loan_id", at.alias("moment")).distinct()
        replayed = servicing.latest_updates(updates.where(F.col("updated_at") <= at)).select(
            "loan_id", *servicing.UPDATED_COLUMNS)
        found = servicing.states_at(history, asked)
        assert found.count() == asked.count()
        assert rows_of(found.where("valid_from is not null").select(replayed.columns)) == rows_of(replayed)


def test_alerts_survive_a_restart_and_are_withdrawn(spark, scratch_dir):
    # Made-up updates; the last one, sent late, shows that loan a was never silent.
    rows = [(1, "a", "2019-01-01", "Current"), (2, "a", "2019-04-01", "In Grace Period"), (3, "a", "2019-04-20", "Late (16-30 days)"),
            (4, "b", "2019-01-01", "odd"), (5, "b", "2019-03-02", None), (6, None, "2019-05-01", "Current"),
            (7, "c", "2019-01-01", "Charged Off"), (8, "a", "2019-02-15", "CURRENT")]
    updates = spark.createDataFrame(rows, "update_id bigint, loan_id string, at string, loan_status string").withColumn(
        "updated_at", F.col("at").cast("timestamp_ntz")).drop("at")
    names = [part.split() for part in LOAN_UPDATES_DDL.split(", ")]
    updates = updates.select(*(F.col(n) if n in updates.columns else F.lit(None).cast(t).alias(n) for n, t in names))
    landing, log, checkpoint = (os.path.join(scratch_dir, name) for name in ("landing", "log", "checkpoint"))

    def arrived(condition: str) -> dict:
        updates.where(condition).coalesce(1).write.mode("append").parquet(landing)
        streams.run_loan_update_stream(spark, landing, log, checkpoint, reduce=servicing.status_entries)
        return {(r.loan_id, r.alert): f"{r.alerted_at:%m-%d}" for r in streams.current_alerts(spark, log).collect()}

    assert arrived("update_id < 4") == {("a", "worse"): "04-20", ("a", "silent"): "03-02"}
    # Exactly 60 days is not silence, and b is due on the very day of the latest update.
    assert arrived("update_id between 4 and 7") == {("a", "worse"): "04-20", ("a", "silent"): "03-02"}
    assert arrived("update_id = 8") == {("a", "worse"): "04-20"}


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[at:] == b[at + 1 :] or a[at + 1 :] == b[at + 1 :])


@SAMPLES
def test_linked_borrowers_equal_all_pairs(spark, request, sample):
    keyed = LoanData.load(spark, request.getfixturevalue(sample)).keyed
    blocks, group = defaultdict(set), {}
    columns = ["zip_code", "addr_state", "home_ownership", "annual_inc", "emp_title"]
    for row in keyed.select("member_id", *columns).distinct().collect():
        group[row.member_id] = row.member_id
        if None not in row[1:] and row.annual_inc > 0 and row.emp_title.strip(" "):
            blocks[row[1:4]].add((round(100 * row.annual_inc), row.emp_title.lower().strip(" "), row.member_id))

    def root(key: str) -> str:
        while group[key] != key:
            key = group[key]
        return key

    for block in blocks.values():
        ordered = sorted(block)
        for i, (low, title, key) in enumerate(ordered):
            for high, other, second in ordered[i + 1 :]:
                if 10 * low < 9 * high:
                    break
                if one_apart(title, other):
                    a, b = sorted((root(key), root(second)))
                    group[b] = a
    expected = {key: root(key) for key in group}
    rows = queries.linked_borrowers(spark, request.getfixturevalue(sample)).collect()
    assert {r.member_id: r.group_id for r in rows} == expected and len(rows) == len(expected)
    sizes = defaultdict(int)
    for top in expected.values():
        sizes[top] += 1
    assert all(r.members == sizes[r.group_id] for r in rows)


def test_a_person_with_a_new_title_and_income_is_linked(spark, scratch_dir):
    # Made-up borrowers: spelling and income drift; the last two differ in two characters or a tenth of income.
    people = [("k1", 50000.0, "Nurse"), ("k2", 54000.0, " nurses"), ("k3", 59999.0, "NURSES"), ("k4", 50000.0, "Purser"), ("k5", 67000.0, "nurses")]
    keyed = spark.createDataFrame(
        [(key, "100xx", "NY", "RENT", income, title) for key, income, title in people],
        "member_id string, zip_code string, addr_state string, home_ownership string, annual_inc double, emp_title string")
    found = {r.member_id: (r.group_id, r.members) for r in borrowers.linked_borrowers(keyed, scratch_dir).collect()}
    assert found == {"k1": ("k1", 3), "k2": ("k1", 3), "k3": ("k1", 3), "k4": ("k4", 1), "k5": ("k5", 1)}


def test_linking_a_crowded_household_stores_few_rows(spark, scratch_dir):
    # Made-up borrowers of one household; their titles are alike or differ in one letter.
    people = spark.range(3000).select(
        F.format_string("k%05d", "id").alias("member_id"), F.lit("100xx").alias("zip_code"), F.lit("NY").alias("addr_state"),
        F.lit("RENT").alias("home_ownership"), (40000.0 + F.col("id") * 10).alias("annual_inc"),
        F.concat(F.lit("senior registered nurse, night shift "), F.chr(65 + F.col("id") % 5)).alias("emp_title"))
    found = borrowers.linked_borrowers(people, scratch_dir).groupBy("group_id", "members").count().collect()
    assert [tuple(row) for row in found] == [("k00000", 3000, 3000)]
    stored = sum(spark.read.parquet(str(folder)).count() for folder in Path(scratch_dir).iterdir())
    assert stored < 2 * 3000


def test_sketches_answer_any_period_within_three_percent(spark, small_dir):
    keyed = LoanData.load(spark, small_dir).keyed
    months = defaultdict(set)
    for row in keyed.where("issue_d is not null").select("issue_d", "member_id").distinct().collect():
        name, year = row.issue_d.split("-")
        months[int(year) * 12 + "JanFebMarAprMayJunJulAugSepOctNovDec".index(name) // 3].add(row.member_id)

    def exact(first: int, last: int) -> int:
        return len(set().union(*(members for month, members in months.items() if first <= month <= last)))

    def near(estimate: int, count: int) -> bool:
        return abs(estimate - count) <= max(1, 0.03 * count)

    rows = queries.members_by_period(spark, small_dir).collect()
    assert len(rows) == len(months)
    for row in rows:
        month = row.month.year * 12 + row.month.month - 1
        assert near(row.members_month, exact(month, month)) and near(row.members_year, exact(month - 11, month))
        assert near(row.members_to_date, exact(0, month))
    sketches = spark.table(f"{queries.database_for(small_dir)}.borrowers_by_month")
    between = borrowers.borrowers_between(sketches, "Mar-2014", "Jul-2016").first().members
    assert near(between, exact(2014 * 12 + 2, 2016 * 12 + 6))
    assert borrowers.borrowers_between(sketches, "Mar-1914", "Jul-1916").first().members == 0


def test_score_shift_finds_the_widest_gap(spark):
    def run(*scores):
        return spark.createDataFrame([(s,) for s in scores], "s int").select(F.col("s").cast("decimal(17,4)").alias("loan_score"))

    earlier, later = run(1, 2, 2, 3, None), run(2, 2, 3, 3, 3, 5)
    n, m, at, gap = reports.score_shift(earlier, later).first()
    assert (n, m, int(at), round(gap, 9)) == (4, 6, 2, round(2 / 6 - 3 / 4, 9))
    n, m, at, back = reports.score_shift(later, earlier).first()
    assert (n, m, int(at), back) == (6, 4, 2, -gap)
    assert tuple(map(float, reports.score_shift(earlier, earlier).first())) == (4, 4, 1, 0)
    assert tuple(reports.score_shift(earlier, run()).first()) == (4, 0, None, None)
    assert tuple(reports.score_shift(run(), run()).first()) == (0, 0, None, None)


@SAMPLES
def test_reasons_add_up_to_the_best_score(spark, request, sample):
    inputs = LoanData.load(spark, request.getfixturevalue(sample)).scoring_inputs
    found = scoring.score_reasons(inputs)
    assert found.where("loan_score is not null and loan_score + points_lost != 2850 or size(reasons) > 4").count() == 0
    points = scoring.join_financial_health(inputs).limit(200).collect()
    weights = dict(zip(scoring.POINT_COLUMNS, [20, 20, 45, 45, 45, 45, 35, 35, 35, 35]))
    reasons = defaultdict(list)
    for row in scoring.score_reasons(inputs, kept=10).collect():
        reasons[row.member_id].append(row.reasons)
    for row in points:
        costs = {name: weight * ((650 if name == "total_payment_pts" else 800) - float(row[name] or 0))
                 for name, weight in weights.items()}
        assert sorted((name for name in costs if costs[name] > 0), key=lambda name: -costs[name]) in reasons[row.member_id]


@pytest.mark.parametrize("sample, previous, as_of", [
    ("small_dir", "2019-10-01 00:00:00", "2019-10-02 00:00:00"), ("small_dir", "2019-03-01 00:00:00", "2019-06-01 00:00:00"),
    ("odd_dir", "2019-05-01 00:00:00", "2019-08-01 00:00:00"), ("small_dir", "2019-10-01 00:00:00", "2019-10-01 00:00:00"),
])
def test_scoring_only_what_changed_equals_a_full_run(spark, request, scratch_dir, sample, previous, as_of):
    arrivals = refresh.Arrivals.load(spark, request.getfixturevalue(sample))
    database = f"loans_changed_{os.path.basename(scratch_dir).replace('-', '_')}"
    before = refresh.refresh_scores(arrivals, database, scratch_dir, previous)
    changed = refresh.refresh_scores_changed(arrivals, database, scratch_dir, previous, as_of)
    stored = rows_of(changed.drop("rescored"))
    taken_over = rows_of(changed.where("not rescored").drop("as_of", "rescored"))
    assert sum(taken_over.values()) > 0 and not taken_over - rows_of(before.drop("as_of"))
    full = refresh.refresh_scores(arrivals, f"{database}_full", f"{scratch_dir}/full", as_of)
    assert stored == rows_of(full)
    table = f"{database}.{refresh._run_table(as_of)}"
    assert rows_of(spark.table(table)) == stored
