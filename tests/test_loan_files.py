"""Delivered-file ingest, checked against Python's own CSV reader line by line."""

from __future__ import annotations

import csv
import datetime
import io
import math

import pytest
from pyspark.sql import functions as F

from loanlens.plans import queries
from loanlens.schemas import RAW_LOAN_COLUMNS
from loanlens.sources import loan_files
from loanlens.sources.tables import read_loan_file_lines

FIELDS = len(RAW_LOAN_COLUMNS)


def brute_force(lines):
    """Expected (good, malformed) keys from a plain-Python reading of the same lines."""
    latest = {}
    for file_name, _, _, delivered_at in lines:
        latest[file_name] = max(latest.get(file_name, delivered_at), delivered_at)
    seen = {}
    for file_name, line_no, line, delivered_at in lines:
        if delivered_at == latest[file_name]:
            seen[(file_name, line_no)] = line
    good, bad = {}, set()
    for key, line in seen.items():
        if key[1] == 1 or not line.strip():
            continue
        strict = line.count('"') % 2 == 0 and _strict_ok(line)
        fields = next(csv.reader(io.StringIO(line), strict=True)) if strict else None
        if fields is None or len(fields) != FIELDS:
            bad.add(key)
        else:
            good[key] = fields
    return good, bad


def _strict_ok(line: str) -> bool:
    """True when every quote opens or closes a whole field."""
    in_quotes, field_start, i = False, True, 0
    while i < len(line):
        ch = line[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    i += 1
                elif i + 1 < len(line) and line[i + 1] != ",":
                    return False
                else:
                    in_quotes = False
        elif ch == '"':
            if not field_start:
                return False
            in_quotes = True
        field_start = ch == "," and not in_quotes
        i += 1
    return not in_quotes


def to_number(text):
    if text == "":
        return None
    try:
        return float(text)
    except ValueError:
        return None


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_ingest_matches_python_csv(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    lines_df = read_loan_file_lines(spark, data_dir)
    lines = [tuple(r) for r in lines_df.collect()]
    good_expected, bad_expected = brute_force(lines)
    good, bad = loan_files.ingest(lines_df)
    good_rows = {(r.file_name, r.line_no): r for r in good.collect()}
    assert set(good_rows) == set(good_expected)
    assert {(r.file_name, r.line_no) for r in bad.collect()} == bad_expected
    for key, fields in good_expected.items():
        row = good_rows[key]
        for (name, kind), text in zip(RAW_LOAN_COLUMNS, fields):
            value = row[name]
            if kind == "string":
                assert value == (text if text != "" else None), (key, name)
            else:
                want = to_number(text)
                if want is not None and math.isnan(want):
                    assert value is not None and math.isnan(value), (key, name)
                elif want is not None and math.isinf(want):
                    continue
                else:
                    assert value == want, (key, name, text)


def test_quotes_commas_and_bad_lines(spark):
    header = ",".join(n for n, _ in RAW_LOAN_COLUMNS)
    filler = [""] * (FIELDS - 3)
    # Made-up lines for the test: a quoted comma, doubled quotes, a stray quote and a short line.
    good_line = ",".join(['1', '"1,250.00"', '"say ""hi"", ok"', *filler])
    stray = ",".join(['2', 'ab"c', 'x', *filler])
    short = "3,4,5"
    unclosed = ",".join(['4', '"open', *filler])
    when = datetime.datetime(2019, 1, 2, 3, 4, 5)
    rows = [("f.csv", 1, header, when), ("f.csv", 2, good_line, when), ("f.csv", 3, stray, when),
            ("f.csv", 4, short, when), ("f.csv", 5, unclosed, when), ("f.csv", 6, "   ", when),
            ("f.csv", 2, good_line, when)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, delivered_at timestamp_ntz")
    good, bad = loan_files.ingest(lines)
    got = good.collect()
    assert len(got) == 1
    assert got[0].loan_amnt is None  # '1,250.00' is not a number
    assert got[0].funded_amnt is None  # and the text field lands where it is, by position
    assert sorted(r.line_no for r in bad.collect()) == [3, 4, 5]


def test_redelivery_replaces_rows(spark):
    header = ",".join(n for n, _ in RAW_LOAN_COLUMNS)
    first, second = datetime.datetime(2019, 1, 2), datetime.datetime(2019, 1, 9)
    line = lambda i: ",".join([str(i), "100.0", *[""] * (FIELDS - 2)])
    rows = [("f.csv", 1, header, first), ("f.csv", 2, line(1), first), ("f.csv", 3, line(2), first),
            ("f.csv", 1, header, second), ("f.csv", 2, line(7), second)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, delivered_at timestamp_ntz")
    good, _ = loan_files.ingest(lines)
    assert [(r.line_no, r.id) for r in good.orderBy("line_no").collect()] == [(2, "7")]


def test_parser_stays_in_builtin_expressions(spark, small_dir):
    good, _ = loan_files.ingest(read_loan_file_lines(spark, small_dir))
    plan = good._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_first_read_names_columns_by_the_header(spark, tiny_dir):
    inferred = queries.infer_loan_file_schema(spark, tiny_dir)
    assert inferred.columns == [name for name, _ in RAW_LOAN_COLUMNS]
    assert dict(inferred.dtypes)["last_pymnt_d"] == "string"
