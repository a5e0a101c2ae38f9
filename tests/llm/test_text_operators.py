"""Text operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanlens.llm import decontamination, packing, personal_data, quality, simhash, toxicity

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _row string"


def table(spark, texts):
    """Documents with ids from 0, and a column whose name could clash."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x") for i, t in enumerate(texts)], DOCUMENTS)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abdeiknorstu", k=draw.randint(2, 7))) for _ in range(300)]
    plain = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(60)]
    near = [plain[0] + " " + " ".join(draw.choices(words, k=1)) for _ in range(5)]
    return [None, "", " ", "<|endoftext|> é漢字", "ab " * 3000, *plain, *near, plain[3], plain[3]]


def test_packed_ids_round_trip(spark, texts):
    folder = os.environ["TOKENIZER_DIR"]
    tokens = packing.tokenize(table(spark, texts).repartition(3), f"{folder}/byte_bpe_50k.tiktoken")
    pieces = packing.cut(tokens, 64)
    encoder = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    expected = {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    found, ends = {}, {}
    for p in sorted(pieces.collect(), key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
        found.setdefault(p.doc_id, {})[p.start] = np.frombuffer(p.ids, "<u4").tolist()
    assert {d: sum((ids for _, ids in sorted(x.items())), []) for d, x in found.items()} == expected
    assert sorted(ends.values())[1:] == [64] * (len(ends) - 1)
    whole = packing.sequences(tokens, 64).collect()
    assert {s.sequence_id: len(s.ids) // 4 for s in whole} == ends


def test_simhash_groups_equal_brute_force(spark, texts):
    rows = simhash.near_duplicates(table(spark, texts)).collect()
    prints = [simhash.simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # the smallest id spreads along links
        group = [min(g for g, q in zip(group, prints) if bin((p ^ q) & (2**64 - 1)).count("1") <= 4) for p in prints]
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))
    kept = simhash.keep_one(table(spark, texts))
    assert kept.columns == table(spark, texts).columns[:-1]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_benchmark_passages_are_found_word_for_word(spark, texts):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    docs = table(spark, [None, "", passage.upper().replace(" ", ", "), "x " * 400 + passage, passage[:40], "Tiny item!", "x tiny items"])
    items = spark.createDataFrame([(1, passage), (2, "tiny item"), (3, None), (3, "..."), (None, passage)], "item_id bigint, text string")
    found = {r.doc_id: (r.n_hit, r["items"], r.contaminated) for r in decontamination.contamination(docs, items).collect()}
    none = (0, [], False)
    only_unnamed = decontamination.contamination(docs, items.where("item_id is null")).where("n_hit > 0").collect()
    assert [(r.doc_id, r["items"]) for r in only_unnamed if r.contaminated] == [(2, [])] and len(only_unnamed) == 2
    assert found == {0: none, 1: none, 2: (14, ["1"], True), 3: (14, ["1"], False), 4: none, 5: (2, ["2"], True), 6: none}


def test_words_near_each_other(spark):
    words = spark.createDataFrame([("red", 1), ("fox", 2)], "word string, term bigint")
    index = decontamination.positional_index(table(spark, ["red a b fox", "fox red", "red a b c d fox"]), words)
    pairs = spark.createDataFrame([("rf", 1, 2)], "item string, first bigint, second bigint")
    assert {r.row for r in decontamination.near_hits(index, pairs, 3).select("row").distinct().collect()} == {
        r.row for r in index.where("doc_id < 2").select("row").distinct().collect()}


def test_personal_data_in_strict_and_loose_forms():
    # All addresses and numbers here are made up.
    field = personal_data.Field(personal_data.examples())
    text = "mail ann.b@example.org, ip 10.0.0.7, call (555) 010-1234 or pay 4111 1111 1111 1111 by 2024-01-02"
    (base, spans), *_ = personal_data.find([text, None, ""], field)
    written = lambda s: [(personal_data.KINDS[k], text[a:b]) for a, k, b in s]
    assert written(base) == [("email", "ann.b@example.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111")]
    assert set(written(spans)) - set(written(base)) == {("phone", "(555) 010-1234")}


def test_loose_address_late_in_a_long_token():
    # A made-up address behind a long made-up link.
    link = "https://www.example.org/" + "path/" * 30 + "?from=joe.lee(at)example.com&page=2"
    (base, spans), = personal_data.find([f"see {link} for more"], personal_data.Field(personal_data.examples()))
    assert base == [] and [f"see {link}"[a:b] for a, _, b in spans] == ["joe.lee(at)example.com"]


def test_redaction_keeps_rows_and_nulls(spark):
    # A made-up address.
    rows = personal_data.redact(table(spark, ["to a@b.cc now", None])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["to <EMAIL> now", None]


def test_disguised_insults_are_scored_like_plain_ones(spark, texts):
    # Made-up labelled documents: the bad ones hold one mild insult.
    plain = [t for t in texts if t][2:60]
    bad = [f"{t} you moron {t[:20]}" for t in plain]
    docs = table(spark, plain + bad)
    labels = spark.createDataFrame([(i, int(i >= len(plain))) for i in range(2 * len(plain))] + [(None, 1)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels)
    disguised = ["such a m0r0n he is", "what a m o r o n", "moooron here", "a morron", "m o r 0 n !"]
    tests = table(spark, [*disguised, "the calm sea", None, ""])
    scores = [r.score for r in toxicity.score(tests, model).orderBy("doc_id").collect()]
    assert min(scores[:5]) > 0.5 > max(scores[5:])
    untaught = toxicity.train(docs, labels.where("toxic = 0"))
    assert toxicity.score(tests, untaught).where("score > 0.01").count() == 0


def test_every_way_to_read_a_disguise():
    # A made-up language model in which all the plain words are equally common.
    trigrams = {}
    for word in ["ass", "as", "stupid", "moron", "hall", "end"]:
        padded = f"  {word} "
        for i in range(len(word) + 1):
            trigrams[padded[i : i + 3]] = trigrams.get(padded[i : i + 3], 0) + 50
    letters = toxicity.Letters(trigrams, frozenset(["hall"]))
    for written, plain in [("a$$", "ass"), ("s t u p ! d", "stupid"), ("morron", "moron"), ("stupid!", "stupid"), ("hall", "hall")]:
        assert plain in toxicity.restored_words(written, letters)
    assert toxicity.restored_words("hall end", letters) == {"hall", "end"}


def test_only_words_that_may_tell_something_are_decoded(monkeypatch):
    # Made-up counts in which one mild insult is telling.
    lexicon = toxicity.Lexicon(toxicity.Letters({"  m": 1}), {"moron": (50, 0), "mor-": (50, 0)}, 100, 100)
    decoded = []
    monkeypatch.setattr(toxicity.Letters, "restore", lambda self, written, pairs=False: decoded.append(written) or "moron")
    assert [lexicon[w] for w in ["haall", "s3a", "tumoorr", "l!fe", ""]][:3] == [(), (), ()]
    assert not {"haall", "s3a", "tumoorr"} & set(decoded)
    for written in ["m0r0n", "MMOORR0N!", "so-m.o.r0n", "oh!m0ron", "m-0-r-o-n-1-2-3-4-5"]:
        assert lexicon[written] and written in decoded


def test_toxicity_on_held_out_documents(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    apart = labels["doc_id"] % 4 == 0
    model = toxicity.train(docs, labels.where(~apart))
    scored = toxicity.score(docs, model).join(labels.where(apart & labels["toxic"].isNotNull()), "doc_id").collect()
    found = [r.toxic for r in scored if r.score >= 0.3]
    assert sum(found) >= 0.8 * sum(r.toxic for r in scored) and sum(found) >= 0.8 * len(found) > 0
    # An id repeated on many rows counts once, and no documents give no scores.
    again = toxicity.train(docs.union(docs.where("doc_id < 3")), labels.where(~apart))
    assert np.allclose(again.coefficients, model.coefficients, atol=0.5)
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), labels)).count() == 0


def test_quality_on_held_out_documents(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    apart = labels["doc_id"] % 4 == 0
    scored = quality.score(docs, labels.where(~apart)).join(labels.where(apart), "doc_id").collect()
    right = np.mean([(r.score >= 0.5) == r.quality for r in scored])
    assert right > max(0.85, np.mean([r.quality for r in scored]))
    assert quality.score(docs.limit(0), labels).count() == 0


def test_every_unlabelled_document_takes_part_in_co_training(spark):
    draw = np.random.default_rng(4)
    sizes = list(quality.WIDTHS.values())

    def views(good: np.ndarray) -> list[np.ndarray]:
        return [np.c_[good + draw.normal(0, 0.8, len(good)), draw.random((len(good), n - 1))] for n in sizes]

    labels = np.arange(40) % 2.0
    few, many = views(labels), views(np.arange(21_000) % 2.0)
    # Only documents beyond the first 20,000 carry the second sign of quality.
    many[0][:, 1] = np.where(np.arange(21_000) >= 20_000, np.arange(21_000) % 2, 0.5)
    pool = spark.createDataFrame(list(zip(*(m.tolist() for m in many))), "text array<double>, metadata array<double>")
    alone = quality.co_train(few, labels, pool.limit(0))
    taught = quality.co_train(few, labels, pool)
    assert taught[0][2] > alone[0][2] + 0.05
    test = views(np.arange(2_000) % 2.0)
    right = [np.mean((quality._odds(m[0], test[0]) > 0) == np.arange(2_000) % 2) for m in (taught, alone)]
    assert right[0] >= right[1] - 0.02


def test_every_operator_takes_an_empty_table(spark):
    none = table(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id bigint, text string")
    tokens = packing.tokenize(none, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken")
    assert packing.cut(tokens).count() == packing.sequences(tokens).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert decontamination.contamination(none, items).count() == 0
    assert personal_data.personal_data(none).count() == 0


def test_checksums_use_little_endian_words():
    assert zlib.crc32(np.array([1], "<u4").tobytes()) == zlib.crc32(b"\x01\0\0\0")
