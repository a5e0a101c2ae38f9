"""Packing tokenised documents into fixed-length training sequences: concatenate and cut.

The corpus is one long run of token ids in storage order. Tokenising notes how many
ids precede each document within its task; the totals of the tasks, one row each, are
summed up to give every task its place in the run. From then on each document knows its
own global position and cuts itself at the multiples of the sequence length, with no
shuffle of token ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loanlens.llm.scratch import stored

SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"
# Rows leave a task once they hold so many ids, so its memory follows the longest document, not the row count.
BATCH_IDS = 1 << 20

TOKENS = "doc_id {0}, task bigint, task_start bigint, n_tokens bigint, ids binary"
PIECES = (
    "doc_id {0}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
)
RUNS = "sequence_id bigint, offset bigint, length bigint, doc_ids array<{0}>, ids binary"


@cache
def _encoding(ranks_path: str):
    """The byte-level BPE whose ranks the file lists; its end-of-text string is one id."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def tokenize(documents: DataFrame, ranks_path: str, end_id: int = 1, doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """Token ids of every document, stored: ``ids`` holds little-endian unsigned 32-bit numbers.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    ``task`` and ``task_start`` say which task wrote the document and how many
    ids that task had written before it. Repeated rows are tokenised as they come.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task, start = _encoding(ranks_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            rows, starts, counts, ids = 0, [], [], []
            for row, value in enumerate(batch.column(1), 1):
                value = value.as_py() or ""
                found = encoding.encode(value, allowed_special="all") if END_OF_TEXT in value else (
                    encoding.encode_ordinary(value))
                found.append(end_id)
                starts.append(start)
                counts.append(len(found))
                ids.append(np.array(found, dtype="<u4").tobytes())
                start += len(found)
                if row == batch.num_rows or start - starts[0] >= BATCH_IDS:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[rows:row], pa.array([task] * len(ids), pa.int64()), pa.array(starts, pa.int64()),
                         pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                        names=["doc_id", "task", "task_start", "n_tokens", "ids"],
                    )
                    rows, starts, counts, ids = row, [], [], []

    kind = documents.schema[doc_id].dataType.simpleString()
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return stored(rows.mapInArrow(encode, TOKENS.format(kind)), "tokens")


def _placed(tokens: DataFrame) -> DataFrame:
    """Each document's place in the whole run of ids: doc_id, place, n_tokens and ids, in storage order."""
    totals = tokens.groupBy("task").agg(F.max(F.col("task_start") + F.col("n_tokens")).alias("total"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("task", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("place"))
    # One row per task that wrote tokens: small at any size of corpus.
    return tokens.join(F.broadcast(places), "task").select(
        "doc_id", (F.col("place") + F.col("task_start")).alias("place"), "n_tokens", "ids")


def cut(tokens: DataFrame, length: int = 2048) -> DataFrame:
    """The pieces of every document when the whole run of ids is cut each ``length`` ids.

    Columns: doc_id, start (ids of the document before the piece), length,
    doc_tokens, sequence_id, offset (place in the sequence) and ids. Every id is
    in one piece, and all sequences but the last are full, so nothing is padded.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], [[] for _ in range(6)]
            places, counts, texts = (batch.column(i).to_pylist() for i in (1, 2, 3))
            for row, (place, count, ids) in enumerate(zip(places, counts, texts)):
                start = 0
                while start < count:
                    sequence, offset = divmod(place + start, length)
                    size = min(length - offset, count - start)
                    rows.append(row)
                    for column, value in zip(columns, (start, size, count, sequence, offset,
                                                       ids[4 * start : 4 * (start + size)])):
                        column.append(value)
                    start += size
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return _placed(tokens).mapInArrow(pieces, PIECES.format(tokens.schema["doc_id"].dataType.simpleString()))


def sequences(tokens: DataFrame, length: int = 2048) -> DataFrame:
    """The training sequences when the whole run of ids is cut each ``length`` ids.

    Columns: sequence_id, length, doc_ids in order and ids. Documents that follow each
    other in storage are joined where they lie; only sequences that straddle two tasks
    travel, as one boundary record per side.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The run being read: where it began and has got to since the last cut, its documents and their ids.
        start, end, docs, parts, done = 0, 0, [], [], []

        def close() -> None:
            if parts:
                done.append((start // length, start % length, end - start, docs, b"".join(parts)))

        for batch in batches:
            for doc, place, count, ids in zip(*batch.columns):
                doc, place, ids = doc.as_py(), place.as_py(), memoryview(ids.as_buffer())
                if place != end:
                    close()
                    start, end, docs, parts = place, place, [], []
                last = place + count.as_py()
                while end < last:
                    size = min(length - end % length, last - end)
                    docs.append(doc)
                    parts.append(ids[4 * (end - place) : 4 * (end - place + size)])
                    end += size
                    if end % length == 0:
                        close()
                        start, docs, parts = end, [], []
                    if len(done) * length >= BATCH_IDS:
                        yield as_batch(done)
                        done.clear()
            # What is left of a sequence outlives its batch.
            parts = [bytes(part) for part in parts]
        close()
        if done:
            yield as_batch(done)

    def as_batch(done: list) -> pa.RecordBatch:
        a, b, c, docs, ids = zip(*done)
        return pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(c, pa.int64()),
             pa.array(docs, pa.list_(doc_type)), pa.array(ids, pa.binary())],
            names=["sequence_id", "offset", "length", "doc_ids", "ids"],
        )

    kind = tokens.schema["doc_id"].dataType
    doc_type = to_arrow_type(kind)
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_ids", "ids")))
    found = stored(_placed(tokens).mapInArrow(join, RUNS.format(kind.simpleString())), "sequences")
    full = F.col("length") == length
    return found.where(full).select("sequence_id", "length", "doc_ids", "ids").union(
        found.where(~full).groupBy("sequence_id").agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts", F.lit(0).cast("bigint"), lambda n, p: n + p["length"]).alias("length"),
            F.flatten(F.transform("parts", lambda p: p["doc_ids"])).alias("doc_ids"),
            F.aggregate("parts", F.lit(b""), lambda x, p: F.concat(x, p["ids"])).alias("ids"),
        )
    )
