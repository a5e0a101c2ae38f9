"""Near-duplicate vectors found with spherical-cap filters.

A filter is a direction; a vector passes it if it lies in the cap around it. The
directions form a product code: space is split in two halves, each half has its own
random directions, and every sum of one from each half is a filter. Four million
filters thus come from four thousand vectors, and all caps that hold a vector are
listed by looking only at halves that can still reach the threshold. Close vectors
share several caps, distant ones hardly any, so the vectors are joined on their caps and
the cosine of each pair found is then computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loanlens.llm.components import connected_components
from loanlens.llm.scratch import stored


#: Shorter vectors are filled up with zeros, which changes no cosine: only in so many dimensions are
#: the caps small and the two halves of a vector alike.
LEAST_SIZE = 64


@cache
def product_code(size: int, directions: int, seed: int) -> list[np.ndarray]:
    """Directions of length sqrt(1/2) in two random half-spaces that are at right angles."""
    random = np.random.default_rng(seed)
    axes = np.linalg.qr(random.standard_normal((size, size)))[0]
    halves = [random.standard_normal((directions, len(part))) @ part for part in np.array_split(axes, 2)]
    return [h / np.linalg.norm(h, axis=1, keepdims=True).clip(1e-12) * 0.5**0.5 for h in halves]


def caps(vectors: np.ndarray, directions: int, expected: float, codes: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of unit ``vectors`` and the filters they pass: two arrays, one entry per pass.

    Each of the ``codes`` has its own filters; the threshold would let a normally
    distributed vector pass ``expected`` of them.
    """
    size = vectors.shape[1]
    least = NormalDist().inv_cdf(1 - expected / directions**2) / size**0.5
    rows, found = [np.empty(0, int)], [np.empty(0, int)]
    for code in range(codes):
        first, second = (vectors @ half.T for half in product_code(size, directions, code))
        for row, (x, y) in enumerate(zip(first, second)):
            i, j = np.flatnonzero(x >= least - y.max()), np.flatnonzero(y >= least - x.max())
            p, q = np.nonzero(x[i, None] + y[j] >= least)
            rows.append(np.full(len(p), row))
            found.append((code * directions + i[p]) * directions + j[q])
    return np.concatenate(rows), np.concatenate(found)


def cap_table(classes: DataFrame, directions: int, expected: float, codes: int) -> DataFrame:
    """(class, size, cap) for each filter that a row (class, vector) of ``classes`` passes."""

    def list_caps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch["vector"].map(len)):
                x = np.stack(group["vector"]).astype(float)
                x = np.pad(x, ((0, 0), (0, max(0, LEAST_SIZE - size))))
                row, cap = caps(x / np.linalg.norm(x, axis=1, keepdims=True), directions, expected, codes)
                yield pd.DataFrame({"class": group["class"].to_numpy()[row], "size": size, "cap": cap})

    return classes.select("class", "vector").mapInPandas(list_caps, "class bigint, size int, cap bigint")


@F.pandas_udf(DoubleType())
def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    """Cosine of two vector columns in double precision."""
    if a.empty:
        return pd.Series(dtype=float)

    def dots(x: pd.Series, y: pd.Series) -> np.ndarray:
        return np.array([np.dot(p.astype(float), q.astype(float)) for p, q in zip(x, y)])

    return pd.Series(dots(a, b) / np.sqrt(dots(a, a) * dots(b, b)))


def near_duplicates(vectors: DataFrame, least: float = 0.9, directions: int = 2048, expected: float = 60.0,
                    codes: int = 5, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors link if their cosine is at least ``least``. More ``codes``, or more
    ``expected`` caps of each, find more of the links; the default misses about one
    in a hundred at a cosine of 0.9 and hardly any above. Identical vectors are compared once and
    counted as often as they occur. Vectors that are null, zero, or hold null or
    non-finite components link with nothing, and vectors of different length never do.
    ``component_id`` is the smallest id reachable, the vector's own included; ``kept``
    marks the vector with that id.
    """
    number = F.aggregate(embedding, F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double"))
    usable = number.isNotNull() & ~F.isnan(number) & (number > 0) & (number < float("inf"))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.when(usable, F.col(embedding)).alias("vector"))
    same = rows.where(F.col("vector").isNotNull()).groupBy("vector").agg(
        F.count("*").alias("n"), F.min("vec_id").alias("first"))
    classes = stored(same.withColumn("class", F.monotonically_increasing_id()), "classes")

    passed = stored(cap_table(classes, directions, expected, codes), "caps")
    a, b = passed.alias("a"), passed.alias("b")
    pairs = a.join(b, (F.col("a.cap") == F.col("b.cap")) & (F.col("a.size") == F.col("b.size"))
                   & (F.col("a.class") < F.col("b.class"))
                   ).select(F.col("a.class").alias("a"), F.col("b.class").alias("b")).distinct()
    one, two = (classes.select(F.col("class").alias(x), F.col("vector").alias(f"v{x}"), F.col("n").alias(f"n{x}"))
                for x in "ab")
    links = stored(pairs.join(one, "a").join(two, "b").where(cosine("va", "vb") >= least)
                   .select("a", "b", "na", "nb"), "links")

    counted = (
        links.select("a", F.col("nb").alias("n")).union(links.select("b", "na"))
        .groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("others"))
    )
    groups = connected_components(links, "a", "b")
    rooted = (
        classes.join(counted, "class", "left").join(groups, F.col("class") == F.col("node"), "left")
        .select("vector", "first", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                F.coalesce("component", "class").alias("root"))
    )
    rooted = stored(rooted, "rooted")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("smallest"))
    found = rows.join(rooted.join(smallest, "root").select("vector", "n_links", "smallest"), "vector", "left")
    component = F.when(F.col("vector").isNull(), F.col("vec_id")).otherwise(F.col("smallest"))
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                        component.alias("component_id"),
                        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
