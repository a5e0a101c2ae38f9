"""The whole corpus pipeline over a small made-up corpus: what each stage keeps."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_every_stage_keeps_what_it_should(spark, scratch_dir):
    draw = random.Random(8)
    words = ["".join(draw.choices("abdeiknorstu", k=draw.randint(3, 8))) for _ in range(400)]

    def prose(count: int) -> list[str]:
        return draw.choices(words, k=count)

    texts = {i: " ".join(prose(80)) for i in range(120)}
    toxic = {i: " ".join(draw.sample([*prose(30), *["zorgling", "you", "vile", "zorgling"] * 4], 46)) for i in range(200, 260)}
    passage = " ".join(prose(30))
    texts |= toxic | {
        300: texts[5], 301: texts[6] + " end", 302: f"{' '.join(prose(20))} {passage}", 303: None, 304: "",
        305: " ".join(prose(60)) + " write to ann.example@mail.example.org now",
    }
    tables = {
        "documents": ([(i, text, None, "web", len(text or "")) for i, text in texts.items()], DOCUMENTS),
        "labels": ([(i, 1, int(i in toxic)) for i in texts if i < 300], "doc_id bigint, quality int, toxic int"),
        "benchmark": ([(1, passage)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{scratch_dir}/{name}.parquet")

    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, scratch_dir), name)
        if name != "packing":
            assert docs.columns == columns
            kept[name] = {row.doc_id: row.text for row in docs.collect()}
    assert kept["toxicity"].keys() == texts.keys() - toxic.keys()
    assert kept["near_duplicates"].keys() == kept["toxicity"].keys() - {300, 301, 304}
    assert kept["decontamination"].keys() == kept["near_duplicates"].keys() - {302}
    redacted = kept["personal_data"]
    assert redacted.keys() == kept["decontamination"].keys()
    assert "ann.example" not in redacted[305] and redacted[7] == texts[7]
    sequences = docs.collect()
    assert {doc for row in sequences for doc in row.doc_ids} == redacted.keys()
    assert [row.length for row in sorted(sequences, key=lambda row: row.sequence_id)][:-1] == [2048] * (len(sequences) - 1)
    assert all(len(row.ids) == 4 * row.length for row in sequences)
