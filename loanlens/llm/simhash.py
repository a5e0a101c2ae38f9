"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are linked with a pivot distance table. Each distinct fingerprint is
stored with its Hamming distance to a set of reference fingerprints. By the triangle
inequality, two fingerprints that differ in at most d bits have distances to any
reference that differ by at most d, so a pair whose largest coordinate difference
exceeds d is discarded unseen; the survivors are verified bit by bit.

Pairs to compare are found by splitting the 64 bits into blocks: with d differing
bits, all but d of the blocks agree. Fingerprints that share such a set of blocks
form a bucket. Only the classes of linked fingerprints are wanted, not all pairs, so
each bucket first links its members to its own smallest fingerprint; after that only
members of different classes are compared. Thousands of near copies thus cost a
number of links in proportion to their count.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.scratch import stored

SEED = 42
BITS = 64
REFERENCES = 8


def simhash(text: str | None, shingle: int = 4) -> int:
    """The fingerprint of one text: a bit is set if over half its shingles' XXH64 hashes set it.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text
    with fewer words than a shingle is one shingle; without words it is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype="<u8")
    counts = np.zeros(BITS, np.int64)
    for chunk in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        counts += np.unpackbits(chunk.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, shingle: int = 4) -> Column:
    """Column of fingerprints as signed 64-bit numbers; see ``simhash``."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(value, shingle) for value in texts], dtype="int64")

    return of(text)


def reference_fingerprints() -> list[int]:
    """The fixed reference fingerprints: hashes of the numbers from 0, as signed numbers."""
    return [int(np.uint64(xxhash.xxh64_intdigest(str(i))).astype(np.int64)) for i in range(REFERENCES)]


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _buckets(fingerprints: DataFrame, max_bits: int, spare: int) -> DataFrame:
    """One row per fingerprint and set of ``spare`` blocks that may be all that agree."""
    bounds = np.linspace(0, BITS, max_bits + spare + 1).astype(int).tolist()
    masks = []
    for kept in combinations(range(max_bits + spare), spare):
        mask = sum((1 << bounds[k + 1]) - (1 << bounds[k]) for k in kept)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    keys = [F.struct(F.lit(i).alias("blocks"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
            for i, m in enumerate(masks)]
    return fingerprints.select("*", F.inline(F.array(*keys)))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4, spare: int = 2) -> DataFrame:
    """Links (a, b) that join exactly the fingerprints connected by steps of ``max_bits`` or fewer.

    ``fingerprints`` has one row per distinct value in column ``fp``. More ``spare``
    blocks make buckets more selective and more numerous; results stay the same.
    """
    keyed = _buckets(fingerprints.select("fp"), max_bits, spare)
    firsts = keyed.groupBy("blocks", "bits").agg(F.min("fp").alias("first"), F.max("fp").alias("last"))
    shared = firsts.where(F.col("first") != F.col("last")).drop("last")
    near_first = stored(
        keyed.join(shared, ["blocks", "bits"])
        .where((F.col("fp") != F.col("first")) & (_distance(F.col("fp"), F.col("first")) <= max_bits))
        .select(F.col("fp").alias("a"), F.col("first").alias("b")).distinct(), "near_first")

    classes = connected_components(near_first, "a", "b")
    pivots = [_distance(F.col("fp"), F.lit(r)).cast("tinyint").alias(f"d{i}")
              for i, r in enumerate(reference_fingerprints())]
    table = (
        fingerprints.select("fp").join(classes, F.col("fp") == F.col("node"), "left")
        .select("fp", F.coalesce("component", "fp").alias("class"), *pivots)
    )
    keyed = _buckets(table, max_bits, spare)
    mixed = (
        keyed.groupBy("blocks", "bits").agg(F.min("class").alias("main"), F.max("class").alias("other"))
        .where(F.col("main") != F.col("other")).drop("other")
    )
    # Of two members in different classes, at least one is outside the bucket's main class.
    members = keyed.join(mixed, ["blocks", "bits"])
    a, b = members.where(F.col("class") != F.col("main")).alias("a"), members.alias("b")
    near = F.greatest(*(F.abs(F.col(f"a.d{i}") - F.col(f"b.d{i}")) for i in range(REFERENCES))) <= max_bits
    across = a.join(
        b,
        (F.col("a.blocks") == F.col("b.blocks")) & (F.col("a.bits") == F.col("b.bits"))
        & (F.col("a.class") != F.col("b.class")) & near
        & (_distance(F.col("a.fp"), F.col("b.fp")) <= max_bits),
    )
    return near_first.union(across.select(F.col("a.class").alias("a"), F.col("b.class").alias("b")).distinct())


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest id of the documents reachable by links, the
    document itself included. Null and empty texts have fingerprint zero and are
    linked like any other. Repeated rows stay repeated; a component whose ids are
    all null has a null ``component_id``.
    """
    prints = stored(documents.select(F.col(doc_id).alias("doc_id"), fingerprint(text, shingle).alias("fp")), "prints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    classes = connected_components(fingerprint_links(distinct, max_bits), "a", "b")
    rooted = stored(
        distinct.join(classes, F.col("fp") == F.col("node"), "left")
        .select("fp", "first", F.coalesce("component", "fp").alias("root")), "rooted")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fp", "component_id"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(documents: DataFrame, shingle: int = 4, max_bits: int = 4, doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """``documents`` with one row of each group of near-duplicates: the first of the smallest id.

    Only fingerprints and row numbers are exchanged; the chosen rows are then picked
    from the documents by number. Documents with null ids are kept if their group has
    no other. A column named ``_row`` is replaced and left out.
    """
    numbered = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    rows = numbered.select(F.struct(F.col(doc_id).isNull().alias("n"), F.col(doc_id).alias("i"), "_row").alias("k"), text)
    groups = near_duplicates(rows, shingle, max_bits, "k", text)
    chosen = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id._row").alias("_row"))
    return numbered.join(chosen, "_row", "left_semi").drop("_row")
