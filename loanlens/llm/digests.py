"""SHA-256 digests over many rows in order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type


def joined_digests(rows: DataFrame, key: str, order: str, value: str, separator: str, into: str) -> DataFrame:
    """Per ``key`` the lowercase hex SHA-256 of its values in order, joined by ``separator``.

    Each key's rows pass through one task as a sorted stream and are hashed as they come,
    so no key is ever held in memory. Null keys form one group and null values count as empty.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = (text or "").encode()
                if running is None or owner != current:
                    done += [] if running is None else [(current, running.hexdigest())]
                    current, running = owner, hashlib.sha256(text)
                else:
                    running.update(between)
                    running.update(text)
            if done:
                yield rows_of(done)
        if running is not None:
            yield rows_of([(current, running.hexdigest())])

    def rows_of(done: list[tuple]) -> pa.RecordBatch:
        owners, digests = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(owners, kind), pa.array(digests)], names=[key, into])

    between = separator.encode()
    kind = to_arrow_type(rows.schema[key].dataType)
    ordered = rows.repartition(key).sortWithinPartitions(key, order).select(key, F.col(value))
    return ordered.mapInArrow(digest, f"`{key}` {rows.schema[key].dataType.simpleString()}, `{into}` string")
