"""Document quality from two views that teach each other.

One classifier sees only the text's make-up, the other only what is known about the
document (language, source, length). Starting from the labelled documents, each labels
the unlabelled ones it is surest of for the other, for some rounds. Both are then
calibrated on labelled documents neither has learned from, and combined.

All unlabelled documents take part. They stay in Spark: what reaches the driver are two
quantiles and the sums of one Newton step per classifier, of the same size for any corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm import regression
from loanlens.llm.scratch import stored

HASHED = 32
WIDTHS = {"text": 12, "metadata": 2 + 2 * HASHED}


def text_features(text: str | None) -> list[float]:
    """The make-up of a whole text: shares of kinds of characters, and how often words repeat."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    counts = np.bincount(data, minlength=256) / max(1, len(data))
    words = (text or "").split()
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()
    repeats = sum(a == b for a, b in zip(words, words[1:])) / max(1, len(words))
    return [
        letters, counts[65:91].sum(), counts[48:58].sum(), counts[32], counts[10],
        counts[33:48].sum() - counts[44] - counts[46], counts[124], counts[33], counts[46],
        len(set(words)) / max(1, len(words)) ** 0.8, repeats, math.log1p(len(data) / max(1, len(words))),
    ]


def metadata_features(lang: Column, source: Column, n_chars: Column) -> Column:
    """Length in logs and its square, and one of 32 buckets each for language and source; null is a value too."""
    length = F.log1p(F.greatest(F.coalesce(n_chars, F.lit(0)), F.lit(0)).cast("double"))
    buckets = F.array(*(F.pmod(F.xxhash64(c), F.lit(HASHED)).cast("int") for c in (lang, source)))
    return F.concat(
        F.array(length / 10, length * length / 100),
        F.transform(F.sequence(F.lit(0), F.lit(2 * HASHED - 1)),
                    lambda i: ((i == buckets[0]) | (i == buckets[1] + HASHED)).cast("double")),
    )


def _matrices(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch.column(v).flatten().to_numpy(zero_copy_only=False).reshape(-1, n) for v, n in WIDTHS.items()]


def _odds(model: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.clip(model[0] + x @ model[1:], -30, 30)


def _limits(pool: DataFrame, models: list[np.ndarray], low: float, high: float) -> list[list[float] | None]:
    """Per view the ``low`` and ``high`` quantile of its odds over the pool; None if the pool is empty."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(_odds(m, x)) for m, x in zip(models, _matrices(batch))], names=list(WIDTHS))

    found = pool.mapInArrow(judge, ", ".join(f"{v} double" for v in WIDTHS))
    return list(found.agg(*(F.percentile_approx(v, [float(low), float(high)], 10_000) for v in WIDTHS)).first())


def _taught(pool: DataFrame, teachers: list[np.ndarray], models: list[np.ndarray],
            limits: list[list[float]]) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Per view how many documents the other view labels, and their gradient and curvature for its model."""
    sizes = [1 + (n + 1) + (n + 1) ** 2 for n in WIDTHS.values()]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(sum(sizes))
        for batch in batches:
            views, parts = _matrices(batch), []
            for view, model in enumerate(models):
                odds, (low, high) = _odds(teachers[1 - view], views[1 - view]), limits[1 - view]
                sure = ((odds <= low) | (odds >= high)) & (low < high)
                gradient, curvature = regression.moments(model, views[view][sure], odds[sure] >= high)
                parts += [[sure.sum()], gradient, curvature.ravel()]
            sums += np.concatenate(parts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["place", "value"])

    rows = pool.mapInArrow(add, "place bigint, value double").groupBy("place").agg(F.sum("value")).collect()
    sums = np.zeros(sum(sizes))
    for place, value in rows:
        sums[place] = value
    return [(part[0], part[1 : n + 2], part[n + 2 :].reshape(n + 1, n + 1))
            for part, n in zip(np.split(sums, np.cumsum(sizes)[:-1]), WIDTHS.values())]


def co_train(labelled: list[np.ndarray], labels: np.ndarray, pool: DataFrame, rounds: int = 5, share: float = 0.05,
             trust: float = 0.5, steps: int = 2) -> list[np.ndarray]:
    """Coefficients of one classifier per view after exchanging confident labels.

    ``pool`` holds both views of the unlabelled documents. In each round a view labels
    those it is surest of, ``share`` more of the pool than the round before and per class
    in proportion to ``labels``, and the other view takes some Newton steps towards them.
    In the last round they weigh ``trust`` times as much as the labelled documents together,
    at any size of the pool.
    """
    models, good = [regression.fit(x, labels) for x in labelled], labels.mean()
    for turn in range(1, rounds + 1):
        teachers, part = models, share * turn
        limits = _limits(pool, teachers, part * (1 - good), 1 - part * good)
        if None in limits:
            return models
        for _ in range(steps):
            following = []
            for model, x, (count, gradient, curvature) in zip(models, labelled, _taught(pool, teachers, models, limits)):
                weight = trust * turn / rounds * len(labels) / max(1, count)
                own = regression.moments(model, x, labels)
                following.append(regression.step(model, own[0] + weight * gradient, own[1] + weight * curvature))
            models = following
    return models


def score(documents: DataFrame, labels: DataFrame, rounds: int = 5, sample: int = 20_000) -> DataFrame:
    """One row per document: doc_id, text_score, metadata_score and score, each from 0 to 1.

    ``documents`` has doc_id, text, lang, source and n_chars, ``labels`` doc_id and
    quality (0 or 1). Learns from all unlabelled and about ``sample`` labelled documents,
    chosen by a hash of the id; scores all. Repeated documents are scored alike, nulls
    count as values of their own, and rows with a null id or label teach nothing. If
    labels of one class are missing, all scores are the share of good ones.
    """

    @F.pandas_udf("array<double>")
    def make_up(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    views = stored(documents.select("doc_id", make_up("text").alias("text"),
                                    metadata_features(F.col("lang"), F.col("source"), F.col("n_chars")).alias("metadata")), "views")
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).groupBy("doc_id").agg(
        F.min(F.col("quality").cast("int")).alias("quality"))
    # One row for each labelled id, however often it is repeated.
    labelled = stored(views.join(known, "doc_id").groupBy("doc_id", "quality").agg(
        F.min(F.struct("text", "metadata")).alias("views")), "labelled")
    part = min(1.0, sample / max(1, labelled.count()))
    taught = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) < int(part * (1 << 31))).select(
        "quality", "views.*").toPandas()
    pool = stored(views.join(labels.select("doc_id"), "doc_id", "left_anti").select(*WIDTHS), "unlabelled")

    y = taught["quality"].to_numpy(float)
    matrices = [np.array(taught[v].tolist(), float).reshape(-1, n) for v, n in WIDTHS.items()]
    if len(set(y)) < 2:
        base = F.lit(float(y.mean()) if len(y) else 0.5)
        return views.select("doc_id", base.alias("text_score"), base.alias("metadata_score"), base.alias("score"))
    apart = np.arange(len(y)) % 4 == 0
    if len(set(y[apart])) < 2 or len(set(y[~apart])) < 2:
        apart = np.ones(len(y), bool)
        learn = apart
    else:
        learn = ~apart
    models = co_train([m[learn] for m in matrices], y[learn], pool, rounds)
    raw = [_odds(m, x[apart])[:, None] for m, x in zip(models, matrices)]
    calibrated = [regression.fit(r, y[apart]) for r in raw]
    both = regression.fit(np.hstack(raw), y[apart])

    @F.pandas_udf("text_score double, metadata_score double, score double")
    def combined(text: pd.Series, metadata: pd.Series) -> pd.DataFrame:
        found = [_odds(m, np.array(x.tolist(), float).reshape(-1, n))[:, None]
                 for m, x, n in zip(models, (text, metadata), WIDTHS.values())]
        return pd.DataFrame({"text_score": regression.predict(calibrated[0], found[0]),
                             "metadata_score": regression.predict(calibrated[1], found[1]),
                             "score": regression.predict(both, np.hstack(found))})

    return views.select("doc_id", combined("text", "metadata").alias("s")).select("doc_id", "s.*")
