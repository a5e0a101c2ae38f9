"""Where jobs keep their outputs, and the writers they use.

Outputs live under one root taken from the session: the shared checkpoint
folder the cluster names in ``spark.checkpoint.dir`` or, failing that, the
session's warehouse folder. Within the root the layout mirrors the data's
life: ``raw/``, ``cleaned/``, ``bad/``, ``processed/``, ``published/``,
``snapshots/``, ``export/`` and ``streams/``.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse
from urllib.request import url2pathname

from pyspark.sql import DataFrame, SparkSession

# CSV options that round-trip any text: quotes doubled inside quoted fields,
# spaces kept, and values spanning lines read back whole.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}

# A task copies so much of a file that many tasks write.
BLOCK_BYTES = 128 * 2**20


def storage_root(spark: SparkSession) -> str:
    """The shared folder jobs write under, read from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """A folder- and identifier-safe name for an input folder, different for every path."""
    path = data_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9_]", "_", os.path.basename(path) or "data")
    return f"{base}_{hashlib.sha256(path.encode()).hexdigest()[:8]}"


def job_root(spark: SparkSession, data_dir: str) -> str:
    """The output root for jobs run over the tables in ``data_dir``."""
    return f"{storage_root(spark)}/loanlens/{dataset_tag(data_dir)}"


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with ``df`` as Parquet.

    Borrower keys are random digits, which Spark's default compression leaves at full length.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Replace the folder at ``path`` with ``df`` as CSV (quotes doubled, spaces kept)."""
    options = dict(CSV_OPTIONS, header="true" if header else "false")
    df.write.mode("overwrite").options(**options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None, header: bool = True,
             multi_line: bool = True) -> DataFrame:
    """Read CSV written with ``CSV_OPTIONS``: typed by position when a schema is given, else inferred.

    Without ``multi_line`` every line is a row of its own, whatever its quotes, and large files are split.
    """
    options = dict(CSV_OPTIONS, header=str(header).lower(), multiLine=str(multi_line).lower())
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_single_csv(df: DataFrame, path: str) -> int:
    """Replace the folder at ``path`` with ``df`` as exactly one headed CSV file; return its number of rows.

    Tasks write parts, whose rows are counted as stored, and then copy blocks of bytes to their
    places in the one file, so none reads more than its share. That needs storage mounted as a
    folder; any other takes a file from one writer only, so there one task writes all rows.
    """
    spark = df.sparkSession
    run = f"{path}_parts/{uuid.uuid4().hex}"
    write_csv(df.limit(0), f"{run}/header")
    header = _files(spark, f"{run}/header")
    if not all(uri.startswith("file:") for uri in header):
        write_csv(df.repartition(1), path)
        return read_csv(spark, path, schema="field string").count()
    write_csv(df, f"{run}/rows", header=False)
    rows = read_csv(spark, f"{run}/rows", schema="field string", header=False).count()

    parts, size = [], 0
    for name in map(_local, [*header, *_files(spark, f"{run}/rows")]):
        parts.append((name, size, os.path.getsize(name)))
        size += parts[-1][2]
    joined = f"{os.path.dirname(os.path.dirname(parts[0][0]))}/joined.csv"
    with open(joined, "wb") as file:
        file.truncate(size)
    block = BLOCK_BYTES
    starts = range(0, size, block)
    spark.sparkContext.parallelize(starts, max(1, len(starts))).foreach(
        lambda start: _copy_bytes(parts, joined, start, min(start + block, size)))

    # The new folder holds a header only until the whole file takes its place.
    write_csv(df.limit(0), path)
    target = _local(_files(spark, path)[0])
    folder, name = os.path.split(target)
    if os.path.exists(f"{folder}/.{name}.crc"):
        os.remove(f"{folder}/.{name}.crc")
    os.replace(joined, target)
    for name, _, _ in parts:
        os.remove(name)
    return rows


def _files(spark: SparkSession, path: str) -> list[str]:
    return sorted(spark.read.text(path).inputFiles())


def _local(uri: str) -> str:
    return url2pathname(urlparse(uri).path)


def _copy_bytes(parts: list[tuple[str, int, int]], target: str, start: int, end: int) -> None:
    """Write the bytes from ``start`` to ``end`` of the joined parts (name, first byte, size) to their place."""
    with open(target, "r+b") as out:
        out.seek(start)
        for name, first, size in parts:
            left = min(end, first + size) - max(start, first)
            if left <= 0:
                continue
            with open(name, "rb") as part:
                part.seek(max(start, first) - first)
                while left:
                    piece = part.read(min(left, 2**20))
                    if not piece:
                        raise EOFError(f"{name} is shorter than when it was written")
                    out.write(piece)
                    left -= len(piece)


def run_concurrently(actions) -> None:
    """Run independent write actions as concurrent Spark jobs and wait for all."""
    actions = list(actions)
    if len(actions) == 1:
        actions[0]()
        return
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        for future in [pool.submit(action) for action in actions]:
            future.result()


def write_tables(frames: dict[str, DataFrame], paths: dict[str, str]) -> None:
    """Replace each folder in ``paths`` with its frame as Parquet, all at once."""
    run_concurrently(lambda df=df, p=paths[name]: write_parquet(df, p) for name, df in frames.items())


def write_tables_with_csv_copies(frames: dict[str, DataFrame], paths: dict[str, str]) -> None:
    """Write each frame as Parquet at its path and as headed CSV at ``path + '_csv'``.

    The Parquet copies are written first and the CSV copies are made from
    them, so both hold the same rows even when an input is not deterministic.
    """
    write_tables(frames, paths)
    spark = next(iter(frames.values())).sparkSession
    run_concurrently(
        lambda p=paths[name]: write_csv(spark.read.parquet(p), p + "_csv") for name in frames
    )


def write_table_with_csv_copy(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path`` and as headed CSV at ``path + '_csv'``."""
    write_tables_with_csv_copies({"table": df}, {"table": path})
