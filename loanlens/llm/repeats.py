"""Removing long passages that occur more than once anywhere in a corpus.

Every byte covered by a string of ``length`` bytes that also starts elsewhere goes. The
question is settled by sorted suffixes, in three steps that keep the exchange small.

1. Each start of a possible string belongs to an anchor, the place of the smallest hash
   among the first ``SPREAD`` positions from there. Equal strings have equal anchors, so
   an anchor whose following bytes occur once needs no sorting, and one whose whole
   surroundings occur again is settled for all its starts.
2. What remains are the surroundings of anchors at the edges of repeated passages. They
   are exchanged whole, which holds all their suffixes in a fraction of the bytes.
   Only where very many differ around one passage, each string is exchanged by itself.
3. Each of them is a run of sorted, front-coded suffixes. A loser tree merges the runs
   and never compares a prefix again that is known to be shared; two neighbours in the
   merged order that share ``length`` bytes are a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.scratch import stored

SPREAD = 64
GRAM = 8
SPREAD_OUT, COPY, AGAIN = 1, 2, 4


def anchored(data: bytes, length: int) -> list[tuple[int, int, int, int]]:
    """(core, whole, first, last) for each anchor: two hashes, and the starts that belong to it."""
    starts = len(data) - length + 1
    if starts < 1:
        return []
    x = np.frombuffer(data, np.uint8).astype(np.uint64)
    grams = np.zeros(len(x) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        grams |= x[i : len(x) - GRAM + 1 + i] << np.uint64(8 * i)
    grams *= np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    step = 1
    while step < SPREAD:
        least = np.minimum(least[: len(least) - step], least[step:])
        step *= 2
    anchors = (least[:starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    firsts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    lasts = np.r_[firsts[1:] - 1, starts - 1]
    shared, digest = length - SPREAD + 1, xxhash.xxh3_64_intdigest
    return [
        (digest(data[a : a + shared]) - 2**63, digest(data[i : j + length], a - i) - 2**63, i, j)
        for a, i, j in zip(anchors[firsts].tolist(), firsts.tolist(), lasts.tolist())
    ]


def _shared(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    end = min(len(a), len(b))
    while known < end and a[known : known + 16] == b[known : known + 16]:
        known += 16
    while known < end and a[known] == b[known]:
        known += 1
    return min(known, end)


def front_coded(data: bytes, length: int) -> list[tuple[int, bytes, int]]:
    """The strings of ``length`` bytes in ``data``, sorted: bytes shared with the one before, the rest, the start."""
    run, before = [], b""
    for text, start in sorted((data[i : i + length], i) for i in range(len(data) - length + 1)):
        known = _shared(before, text, 0)
        run.append((known, text[known:], start))
        before = text
    return run


def merge(runs: list[list[tuple[int, bytes, int]]]) -> Iterator[tuple[int, int, int]]:
    """All strings of the runs in order: bytes shared with the one before, number of the run, start.

    A loser tree in which every waiting string remembers how much it shares with the
    string that beat it. The one that shares more with the last winner comes first; only
    equal counts call for a comparison, and that begins behind the shared bytes.
    """
    size = 1 << (len(runs) - 1).bit_length()
    at, text, known = [0] * size, [None] * size, [0] * size
    for i, run in enumerate(runs):
        text[i] = run[0][1] if run else None

    def play(a: int, b: int) -> tuple[int, int]:
        if text[a] is None or text[b] is None:
            return (b, a) if text[a] is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        same = _shared(text[a], text[b], known[a])
        winner, loser = (a, b) if text[a][same:] <= text[b][same:] else (b, a)
        known[loser] = same
        return winner, loser

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while text[best] is not None:
        run = runs[best]
        yield known[best], best, run[at[best]][2]
        at[best] += 1
        if at[best] < len(run):
            known[best], rest, _ = run[at[best]]
            text[best] = text[best][: known[best]] + rest
        else:
            text[best] = None
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def repeated_starts(surroundings: list[bytes], length: int) -> list[set[int]]:
    """For each text the starts of strings that occur again in it or in another of them."""
    found: list[set[int]] = [set() for _ in surroundings]
    before = None
    for known, run, start in merge([front_coded(data, length) for data in surroundings]):
        if known >= length:
            found[before[0]].add(before[1])
            found[run].add(start)
        before = run, start
    return found


def _spans(starts: list[tuple[int, int]], length: int) -> list[list[int]]:
    """Merged byte ranges covered by strings that start in the given (first, last) ranges."""
    spans: list[list[int]] = []
    for first, last in sorted(starts):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], last + length)
        else:
            spans.append([first, last + length])
    return spans


def _grouped(found: np.ndarray) -> pd.DataFrame:
    """Anchors (core, whole, first, last, row) of a batch of texts, keyed so that no group grows with a common passage.

    ``key`` brings anchors together that must be compared: those of one core. Only two
    different surroundings per core and batch go there, enough to show that they differ.
    Any more are spread by their whole surroundings, and a copy of surroundings the batch
    already has is known to be repeated and needs no company. ``place`` packs the first
    start, how many follow it, and three flags: SPREAD_OUT, COPY and AGAIN.
    """
    order = np.lexsort((found[:, 1], found[:, 0]))
    core, whole, first, last, row = found[order].T
    new_core = np.r_[True, core[1:] != core[:-1]][: len(core)]
    new = new_core | np.r_[True, whole[1:] != whole[:-1]][: len(core)]
    turn = np.cumsum(new)
    spread = new & (turn - np.maximum.accumulate(np.where(new_core, turn, 0)) >= 2)
    again = ~new | ~np.r_[new[1:], True][: len(core)]
    keyed = np.empty((len(core), 4), np.int64)
    keyed[order] = np.c_[
        np.where(new, np.where(spread, core ^ whole, core), row), np.where(new, whole, 0), row,
        first * 1024 + (last - first) * 8 + spread * SPREAD_OUT + ~new * COPY + again * AGAIN]
    return pd.DataFrame(keyed, columns=["key", "whole", "row", "place"])


def _anchors(numbered: DataFrame, length: int) -> DataFrame:
    """Anchors whose core occurs more than once: core, row, first, last and whether they are ``settled``.

    The starts of settled anchors are all repeated. Those with a ``core`` stand for
    surroundings that differ from others of that core; some of their strings may be repeated.
    """

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [np.empty((0, 5), np.int64)]
            for part in np.array_split(np.arange(len(batch)), max(1, len(batch) // 500)):
                rows = [(*found, row) for row, text in zip(batch["row"].iloc[part], batch["text"].iloc[part])
                        for found in anchored((text or "").encode(), length)]
                parts.append(np.array(rows, np.int64).reshape(-1, 5))
            yield _grouped(np.concatenate(parts))

    def flag(bit: int) -> Column:
        return F.col("place").bitwiseAND(F.lit(bit)) != 0

    key, whole = Window.partitionBy("key"), Window.partitionBy("key", "whole")
    first = F.shiftright("place", 10)
    edge = ~flag(COPY) & (F.col("turn") == 1) & (flag(SPREAD_OUT) | (F.col("n_key") > F.col("n_whole")))
    core = F.when(flag(SPREAD_OUT), F.col("key").bitwiseXOR(F.col("whole"))).otherwise(F.col("key"))
    return (
        numbered.select("row", "text").mapInPandas(anchors, "key bigint, whole bigint, row bigint, place bigint")
        .withColumn("n_key", F.count("*").over(key)).where((F.col("n_key") > 1) | flag(SPREAD_OUT | AGAIN))
        .withColumn("n_whole", F.count("*").over(whole))
        .withColumn("turn", F.row_number().over(whole.orderBy("row", "place")))
        .select(F.when(edge, core).alias("core"), "row", first.cast("int").alias("first"),
                (first + F.shiftright("place", 3).bitwiseAND(F.lit(127))).cast("int").alias("last"),
                (flag(AGAIN) | (F.col("n_whole") > 1)).alias("settled"))
        .where(F.col("core").isNotNull() | F.col("settled"))
    )


def _exchanged(numbered: DataFrame, anchors: DataFrame, length: int, crowd: int) -> DataFrame:
    """What has to meet by ``key`` to find the repeated strings at the edges: key, row, first, data.

    The surroundings of a core meet whole. Where there are more than ``crowd`` of them,
    each of their strings goes its own way instead, as a digest and once per stretch of
    texts; strings that the stretch has twice are repeated and come without data.
    """

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, seen = [], {}
            for row, text, ranges in zip(batch["row"], batch["text"], batch["ranges"]):
                data = text.encode()
                for r in ranges:
                    if not r["crowded"]:
                        rows.append((r["core"], row, r["first"], data[r["first"] : r["last"] + length]))
                        continue
                    for start in range(r["first"], r["last"] + 1):
                        digest = xxhash.xxh3_128_digest(data[start : start + length])
                        before = seen.setdefault(digest, (row, start))
                        if before is None:
                            rows.append((row, row, start, b""))
                        elif before != (row, start):
                            rows += [(before[0], *before, b""), (row, row, start, b"")]
                            seen[digest] = None
                        else:
                            rows.append((int.from_bytes(digest[:8], "little", signed=True), row, start, digest[8:]))
                if len(rows) > 50_000:
                    yield pd.DataFrame(rows, columns=["key", "row", "first", "data"])
                    rows = []
                if len(seen) > 200_000:
                    seen = {}
            yield pd.DataFrame(rows, columns=["key", "row", "first", "data"])

    edges = anchors.where(F.col("core").isNotNull())
    # At most one core for every ``crowd`` edges.
    crowded = F.broadcast(edges.groupBy("core").agg(F.count("*").alias("n")).where(F.col("n") > crowd)
                          .select("core", F.lit(True).alias("crowded")))
    ranges = edges.join(crowded, "core", "left").groupBy("row").agg(
        F.collect_list(F.struct("core", "first", "last", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("ranges"))
    # All columns, as where the texts are cut: so both joins share one shuffle of the texts.
    return numbered.join(ranges, "row").mapInPandas(
        surroundings, "key bigint, row bigint, first int, data binary")


def repeated_ranges(numbered: DataFrame, length: int, crowd: int = 1000) -> DataFrame:
    """(row, first, last): starts of repeated strings in the texts of ``numbered`` (row, text)."""

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for batch in batches for r in batch.itertuples(index=False))
        found = []
        for (_, size), group in groupby(rows, key=lambda r: (r.key, min(len(r.data), length))):
            group = list(group)
            if not size:
                found += [(r.row, r.first, r.first) for r in group]
            elif len(group) > 1:
                for r, starts in zip(group, repeated_starts([r.data for r in group], size)):
                    found += [(r.row, r.first + start, r.first + start) for start in sorted(starts)]
            if len(found) > 50_000:
                yield pd.DataFrame(found, columns=["row", "first", "last"])
                found = []
        yield pd.DataFrame(found, columns=["row", "first", "last"])

    anchors = stored(_anchors(numbered, length), "anchors")
    settled = _exchanged(numbered, anchors, length, crowd).repartition("key").sortWithinPartitions(
        "key", F.octet_length("data")).mapInPandas(settle, "row bigint, first int, last int")
    return settled.union(anchors.where("settled").select("row", "first", "last"))


def remove_repeats(documents: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, spans (removed byte ranges) and kept (the remaining bytes).

    Strings are judged on the texts as given, within and across documents, and never
    cross from one document to the next. Null texts are empty; repeated rows are
    documents of their own, so their long texts go from both.
    """
    if length < 2 * SPREAD:
        raise ValueError(f"strings must have {2 * SPREAD} bytes at least")
    numbered = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                                       F.coalesce(F.col(text), F.lit("")).alias("text")), "numbered").where(F.col("row").isNotNull())
    ranges = repeated_ranges(numbered, length).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("first", "last"))).alias("ranges"))

    @F.pandas_udf("n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for value, found in zip(texts, ranges):
            data = value.encode()
            spans = _spans([(r["first"], r["last"]) for r in found] if found is not None else [], length)
            ends = [0, *(end for _, end in spans)]
            kept = b"".join(data[a:b] for a, b in zip(ends, [*(start for start, _ in spans), len(data)]))
            rows.append((len(data), [{"start": a, "end": b} for a, b in spans], kept))
        return pd.DataFrame(rows, columns=["n_bytes", "spans", "kept"])

    return numbered.join(ranges, "row", "left").select("doc_id", cut("text", "ranges").alias("c")).select("doc_id", "c.*")
