"""Ready-to-run corpus queries over a folder of tables (documents, embeddings, pages, benchmark, labels)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import (
    decontamination,
    embeddings,
    languages,
    licences,
    packing,
    personal_data,
    quality,
    repeats,
    sharding,
    simhash,
    toxicity,
)

SEQUENCE_LENGTH = 2048
TOXIC_SCORE = 0.3
SHARDS = [f"shard-{i:04d}" for i in range(1024)]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level BPE ranks in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    tokens = packing.tokenize(read(spark, data_dir, "documents"), vocabulary_path())
    return packing.cut(tokens, SEQUENCE_LENGTH).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=4, max_bits=4)


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place(read(spark, data_dir, "documents"), SHARDS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and of which items."""
    found = decontamination.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic; a fixed quarter of the ids is held out of training."""
    documents = read(spark, data_dir, "documents")
    scored = toxicity.score(documents.select("doc_id", "text"), fitted_toxicity(documents, read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def held_out(doc_id: str) -> Column:
    """True for the quarter of document ids kept for measuring models."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fitted_toxicity(documents: DataFrame, labels: DataFrame) -> toxicity.Model:
    return toxicity.train(documents, labels.where(~held_out("doc_id")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data: counts per kind, a digest of well-formed data, all spans."""
    found = personal_data.personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each vector at a cosine of 0.9 or more, and the group it belongs to."""
    return embeddings.near_duplicates(read(spark, data_dir, "embeddings"), least=0.9)


def page_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of every web page, stated or inherited from the path above it."""
    pages = read(spark, data_dir, "pages").select("page_id", licences.url_path("url").alias("path"), "html")
    return licences.scan(pages, licences.notice_table(spark), file_id="page_id", text="html")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality; a fixed quarter of the ids is held out of training."""
    labels = read(spark, data_dir, "labels").where(~held_out("doc_id"))
    found = quality.score(read(spark, data_dir, "documents"), labels)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "text_score", "metadata_score", "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without strings of 200 bytes that occur elsewhere."""
    found = repeats.remove_repeats(read(spark, data_dir, "documents"), length=200)
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document's text; a fixed quarter of the ids is held out of training."""
    documents = read(spark, data_dir, "documents")
    model = languages.fit(documents.where(~held_out("doc_id")))
    return languages.predict(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
