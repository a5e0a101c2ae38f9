"""Language identification, on made-up texts."""

from __future__ import annotations

import numpy as np

from loanlens.llm import languages

COLUMNS = "doc_id bigint, text string, lang string, score string"
# Invented sentences; each language has letters and endings of its own.
TEXTS = {
    "en": "The weather in the north was cold and the ships waited for the wind.",
    "de": "Das Wetter im Norden war kalt und die Schiffe warteten auf günstigen Wind.",
    "el": "Ο καιρός στον βορρά ήταν κρύος και τα πλοία περίμεναν τον άνεμο.",
}


def test_languages_of_odd_texts(spark):
    rows = [(i, text, lang, "x") for i, (lang, text) in enumerate(TEXTS.items())] * 2
    rows += [(7, None, "en", None), (8, "some text", None, None), (9, "", "de", None)]
    model = languages.fit(spark.createDataFrame(rows, COLUMNS))
    assert sorted(model.languages) == ["de", "el", "en"]
    asked = {
        "the wind was cold": "en", "WARTETEN DIE SCHIFFE!": "de", "τα πλοία": "el", None: "und", "": "und",
        "12 345 ... !?": "und", "日本": model.languages[0], "ship " * 400_000 + "the": "en",
    }
    documents = spark.createDataFrame([(None, text, "kept", "old") for text in asked] * 2, COLUMNS)
    found = languages.predict(documents, model).collect()
    assert len(found) == 2 * len(asked) and {row.lang for row in found} == {"kept"}
    assert {row.text: row.lang_pred for row in found} == asked
    assert all(0 <= row.score <= 1 for row in found)
    assert {row.score for row in found if row.lang_pred == "und"} == {0.0}


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], COLUMNS)
    model = languages.fit(empty)
    assert languages.predict(empty, model).count() == 0
    one = spark.createDataFrame([(1, "text", None, None)], COLUMNS)
    assert languages.predict(one, model).first().lang_pred == "und"


def test_long_texts_count_each_letter_once(monkeypatch):
    texts = ["Größe, 12 und ab", None, "x", "", "ab cd" * 3]
    whole = [np.concatenate(parts) for parts in zip(*languages._triples(texts))]
    monkeypatch.setattr(languages, "BLOCK", 3)
    pieces = [np.concatenate(parts) for parts in zip(*languages._triples(texts))]
    assert all((a == b).all() for a, b in zip(whole, pieces))
    assert np.bincount(whole[1]).tolist() == [10, 0, 1, 0, 12]


def test_more_than_one_word_of_languages(spark):
    """Seventy made-up languages, each writing one syllable of its own."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = {f"l{i:02d}": letters[i % 26] + letters[i // 26] + "q" for i in range(70)}
    rows = [(0, f"{word} {word}", lang, None) for lang, word in words.items()]
    model = languages.fit(spark.createDataFrame(rows, COLUMNS))
    found = languages.predict(spark.createDataFrame(rows, COLUMNS), model)
    assert model.masks.shape[0] == 2 and found.where("lang = lang_pred").count() == 70
