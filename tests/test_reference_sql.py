"""Every query with reference SQL returns exactly the rows the SQL states.

The SQL runs in DuckDB over the same Parquet tables; the comparison is of
column names and of the multiset of rows, on a regular sample and on the
copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from loanlens.plans import queries
from loanlens.plans.reference_sql import reference_sql
from tests.helpers import duckdb_over, rows_of, sql_rows

REFERENCE = reference_sql()


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference_sql(spark, request, sample, name):
    data_dir = request.getfixturevalue(sample)
    df = getattr(queries, name)(spark, data_dir)
    columns, expected = sql_rows(duckdb_over(data_dir), REFERENCE[name])
    assert df.columns == columns
    actual = rows_of(df)
    assert actual == expected, (
        f"only in Spark: {list((actual - expected).elements())[:3]}; "
        f"only in SQL: {list((expected - actual).elements())[:3]}"
    )
