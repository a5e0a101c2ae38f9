"""Language of a text from Bloom filters of letter triples, one bit slice per language.

A triple is a letter with the characters beside it, lower-cased, where everything that is
not a letter counts as one blank. A language's filter holds the triples that make up at
least a set share of its text, so it never holds more than one over that share. The
filters of all languages lie side by side: one read per hash returns a bitmask, and the
masks of the hashes, combined, name every language that has the triple. Counting the bits
of each language over a text, less those that chance alone would set, gives the decision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.scratch import stored

UNDETERMINED = "und"
BITS = 18
# Odd multipliers, one per hash: the top bits of the product are the place in the filter.
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
BLOCK = 1 << 20


@dataclass(frozen=True)
class Model:
    """``masks[i, p]``: which of the languages ``64 * i`` and on have bit ``p`` set; the likeliest language first."""

    languages: list[str]
    masks: np.ndarray
    false_positives: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def _triples(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the triples of all texts, and the text each is in, in blocks of bounded size."""
    parts, owners, size = [], [], 0
    for row, text in enumerate(texts):
        text = text or ""
        for start in range(0, len(text), BLOCK):
            end = start + BLOCK
            # The first and last character of a part are only there as neighbours.
            parts.append(f"{text[start - 1] if start else ' '}{text[start:end]}{text[end : end + 1] or ' '}".lower())
            owners.append(row)
            size += len(parts[-1])
            if size >= BLOCK:
                yield _numbered(parts, owners)
                parts, owners, size = [], [], 0
    if parts:
        yield _numbered(parts, owners)


def _numbered(parts: list[str], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(part) for part in parts])
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    centre = _letters()[codes]
    codes[~centre] = 0
    ends = np.cumsum(sizes)
    centre[ends - 1] = centre[ends - sizes] = False
    at = np.flatnonzero(centre)
    return (codes[at - 1] << 42) | (codes[at] << 21) | codes[at + 1], np.repeat(owners, sizes)[at]


def _places(triples: np.ndarray) -> list[np.ndarray]:
    """Where each hash puts the triples in a filter."""
    mixed = triples.astype(np.uint64)
    mixed ^= mixed >> np.uint64(31)
    return [(mixed * np.uint64(factor)) >> np.uint64(64 - BITS) for factor in HASHES]


def fit(documents: DataFrame, text: str = "text", lang: str = "lang", share: int = 20_000,
        most_languages: int = 1024) -> Model:
    """Learn from all documents with a language which triples each language has.

    A triple counts for a language if it is at least one in ``share`` of the letters
    written in it, so a filter takes ``share`` triples at most and a stray text in
    another language adds none. Rows with a null language or text are left out; of more
    than ``most_languages`` languages those with the most letters are learned. The caller
    gets one filter of fixed size per language, however large the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pd.DataFrame({"lang": batch.column(0).to_pylist(), "text": batch.column(1).to_pylist()})
            for language, group in rows.groupby("lang"):
                for triples, _ in _triples(group["text"].tolist()):
                    found, times = np.unique(triples, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(times)],
                        names=["lang", "triple", "n"])

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << BITS, bool)
        for places in _places(group["triple"].to_numpy()):
            bits[places] = True
        return pd.DataFrame({"lang": group["lang"][:1], "letters": group["letters"][:1],
                             "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    labelled = documents.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = stored(
        labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
        .mapInArrow(count, "lang string, triple bigint, n bigint")
        .groupBy("lang", "triple").agg(F.sum("n").alias("n")), "triples")
    letters = counts.groupBy("lang").agg(F.sum("n").alias("letters")).orderBy(F.desc("letters"), "lang").limit(most_languages)
    filters = (
        counts.join(F.broadcast(letters), "lang").where(F.col("n") * share >= F.col("letters"))
        .groupBy("lang").applyInPandas(fill, "lang string, letters bigint, bits binary")
        .collect()
    )
    filters.sort(key=lambda f: (-f["letters"], f["lang"]))
    masks = np.zeros((-(-len(filters) // 64), 1 << BITS), np.uint64)
    filled = np.zeros(len(filters))
    for i, found in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(found["bits"], np.uint8), bitorder="little")
        masks[i // 64] |= bits.astype(np.uint64) << np.uint64(i % 64)
        filled[i] = bits.mean()
    return Model([f["lang"] for f in filters], masks, filled ** len(HASHES))


def predict(documents: DataFrame, model: Model, text: str = "text", into: str = "lang_pred",
            score: str = "score") -> DataFrame:
    """Each document's language in column ``into``, and how clearly it leads, 0 to 1, in ``score``.

    The lead is the part of the winner's triples that the runner-up lacks. Texts that are
    null or have no letter, and all texts if no language was learned, are ``und`` with
    score 0. Ties, and letters that no language knows, go to the language with the most
    letters in training. Repeated rows are scored alike; columns with the two names are replaced.
    """
    size = len(model.languages)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            hits, letters = np.zeros((size + 1, rows)), np.zeros(rows)
            for triples, owners in _triples(batch.column(text).to_pylist()):
                letters += np.bincount(owners, minlength=rows)
                places = _places(triples)
                for i, words in enumerate(model.masks):
                    mask = words[places[0]]
                    for more in places[1:]:
                        mask &= words[more]
                    for bit in range(min(64, size - 64 * i)):
                        has = (mask >> np.uint64(bit)) & np.uint64(1)
                        hits[64 * i + bit] += np.bincount(owners, has, minlength=rows)
            # Of the triples a language lacks, its share of false positives is counted too.
            wrong = np.append(model.false_positives, 0)[:, None]
            hits = np.maximum(hits - letters * wrong, 0) / np.maximum(1 - wrong, 1e-9)
            best = hits[:size].argmax(0) if size else np.zeros(rows, int)
            lead = hits[best, np.arange(rows)]
            hits[best, np.arange(rows)] = 0
            known = (letters > 0) & (size > 0)
            found = np.array([*model.languages, UNDETERMINED], object)[np.where(known, best, size)]
            scores = np.where(known & (lead > 0), 1 - hits.max(0) / np.maximum(lead, 1e-9), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(found, pa.string()), pa.array(scores)],
                names=[*names, into, score])

    kept = documents.drop(into, score)
    names = kept.columns
    schema = kept.withColumns({into: F.lit(""), score: F.lit(0.0)}).schema
    return documents.mapInArrow(decide, schema)
