"""Intermediate tables in the shared folder, for work that must survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from loanlens.sources.storage import storage_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared storage root and read back.

    Every later stage reads the files, so a lost executor costs its own tasks
    only, and values such as row numbers stay as first written. The folder is
    left to the storage's own retention.
    """
    spark = df.sparkSession
    path = f"{storage_root(spark)}/loanlens/scratch/{uuid.uuid4().hex}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
