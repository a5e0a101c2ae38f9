"""Readers and SQL access: typed CSV by position, inferred CSV, views over the derived tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import functions as F

from loanlens.functions.keys import packed, unpacked
from loanlens.operators import scoring
from loanlens.plans.datasets import LoanData
from loanlens.sources.storage import read_csv, write_parquet
from tests.helpers import rows_of


def test_typed_csv_binds_by_position_and_nulls_bad_numbers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "typed")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as fh:
        # Made-up rows: a header with other names, a malformed number, and a quoted comma.
        fh.write("first,second,third\n")
        fh.write('a,abc,"say ""hi"", ok"\n')
        fh.write("b,12.5,plain\n")
    df = read_csv(spark, path, schema="name string, amount double, note string")
    got = {r.name: r for r in df.collect()}
    assert got["a"].amount is None and got["a"].note == 'say "hi", ok'
    assert got["b"].amount == 12.5


def test_inferred_csv_reads_numbers_as_numbers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "inferred")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write("id,amount\n1,2.5\n2,3.0\n")
    df = read_csv(spark, path)
    assert dict(df.dtypes) == {"id": "int", "amount": "double"}


def test_sql_over_views_equals_dataframes(spark, tiny_dir):
    data = LoanData.load(spark, tiny_dir)
    names = data.register_views(prefix="t_")
    assert "t_loan_scores" in names
    via_sql = spark.sql("SELECT loan_final_grade, count(*) AS n FROM t_loan_scores GROUP BY loan_final_grade")
    via_df = data.scores().groupBy("loan_final_grade").count()
    assert rows_of(via_sql) == rows_of(via_df)


def test_scoring_can_keep_borrowers_without_delinquency(spark, tiny_dir):
    data = LoanData.load(spark, tiny_dir)
    strict = scoring.scoring_inputs(data.loans, data.repayments, data.delinquencies, data.details,
                                    data.customers, data.excluded)
    lenient = scoring.scoring_inputs(data.loans, data.repayments, data.delinquencies, data.details,
                                     data.customers, data.excluded, without_delinquency=True)
    strict_ids = {r.member_id for r in strict.select("member_id").collect()}
    lenient_rows = {r.member_id: r.delinq_2yrs for r in lenient.select("member_id", "delinq_2yrs").collect()}
    assert strict_ids <= set(lenient_rows)
    assert all(lenient_rows[m] == 0 for m in set(lenient_rows) - strict_ids)
    assert len(lenient_rows) > len(strict_ids)


def test_stored_borrower_keys_take_little_more_than_their_information(spark, scratch_dir):
    keys = spark.range(20000).coalesce(1).select(F.sha2(F.col("id").cast("string"), 256).alias("member_id"))
    write_parquet(keys, f"{scratch_dir}/keys")
    assert sum(f.stat().st_size for f in Path(scratch_dir, "keys").glob("*.parquet")) < 45 * 20000


def test_packed_keys_are_unpacked_as_they_were(spark):
    # Made-up keys: a fingerprint, the same in capitals, texts of 31 to 33 characters, accents, empty and NULL.
    keys = ["0a" * 32, "0A" * 32, "0a" * 31, "x" * 31, "x" * 32, "x" * 33, "é\u4e00", "01", "", None]
    df = spark.createDataFrame([(k,) for k in keys], "member_id string").select("member_id", packed("member_id").alias("short"))
    rows = df.withColumn("back", unpacked("short")).collect()
    assert [r.back for r in rows] == keys
    assert len({bytes(r.short) for r in rows[:-1]}) == len(keys) - 1 and len(rows[0].short) == 33
