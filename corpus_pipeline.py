"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written and read
back before the next stage. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import decontamination, packing, personal_data, simhash, toxicity
from loanlens.llm.queries import SEQUENCE_LENGTH, TOXIC_SCORE, fitted_toxicity, read, vocabulary_path
from loanlens.llm.scratch import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold.

    A column named ``toxicity_score`` is replaced and left out.
    """
    model = fitted_toxicity(docs, read(spark, data_dir, "labels"))
    return toxicity.score(docs, model, into="toxicity_score").where(
        F.col("toxicity_score") < TOXIC_SCORE).drop("toxicity_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return simhash.keep_one(docs, shingle=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark passages over a twentieth or more of their words."""
    return decontamination.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with personal data replaced by placeholders and ``n_chars`` counted anew."""
    return personal_data.redact(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 2048 token ids."""
    tokens = packing.tokenize(docs, vocabulary_path())
    return packing.sequences(tokens, SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents table, each result stored before the next stage."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
