"""Repeated passages against brute force over made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from loanlens.llm import repeats


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    kept = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone.update(range(i, i + length))
        kept.append(bytes(b for i, b in enumerate(d) if i not in gone))
    return kept


def test_merge_orders_strings_and_counts_shared_bytes():
    draw = random.Random(1)
    texts = ["".join(draw.choices("ab", k=draw.randint(3, 30))).encode() for _ in range(7)]
    order = [(texts[run][start : start + 3], known) for known, run, start in
             repeats.merge([repeats.front_coded(t, 3) for t in texts])]
    strings = [s for s, _ in order]
    assert strings == sorted(t[i : i + 3] for t in texts for i in range(len(t) - 2))
    assert [k for _, k in order[1:]] == [repeats._shared(a, b, 0) for a, b in zip(strings, strings[1:])]


@pytest.mark.parametrize("alphabet", ["abcdefg é", "ab", "a"])
def test_removal_equals_brute_force(spark, alphabet):
    draw = random.Random(2)
    make = lambda n: "".join(draw.choices(alphabet, k=n))
    one, two = make(700), make(260)
    texts = [None, "", make(150), one, one[:420] + "#" + one[420:], make(90) + two + make(300), two, "x" + two[1:205],
             two[60:] + one[:199], one[30:229] + "!", "#" + one[300:500] + make(3), make(2000), one]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(rows).collect()}
    assert found == dict(enumerate(brute_force(texts, 200)))


def test_common_passage_with_different_surroundings_is_spread(spark):
    draw = random.Random(4)
    make = lambda n: "".join(draw.choices("abcdefgh", k=n))
    passage = make(330)
    texts = [make(draw.randint(0, 90)) + passage + make(draw.randint(0, 90)) for _ in range(300)]
    texts += [texts[0], texts[1] + make(5), make(80) + passage[:230], passage[120:] + make(80)]
    numbered = spark.createDataFrame(list(enumerate(texts)), "row bigint, text string").repartition(4).cache()
    anchors = repeats._anchors(numbered, 200).cache()
    assert anchors.where("core is not null").groupBy("core").count().agg({"count": "max"}).first()[0] > 100
    exchanged = repeats._exchanged(numbered, anchors, 200, crowd=20)
    assert exchanged.where("octet_length(data) > 0").groupBy("key").count().agg({"count": "max"}).first()[0] <= 20
    starts = {(r.row, i) for r in repeats.repeated_ranges(numbered, 200, crowd=20).collect() for i in range(r.first, r.last + 1)}
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    assert starts == {(n, i) for n, t in enumerate(texts) for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1}


def test_batch_sends_two_surroundings_of_a_core_to_one_group():
    found = repeats._grouped(np.array([(7, whole, 0, 9, row) for row, whole in enumerate([1, 2, 3, 4, 4, 5] * 50)]))
    assert found[found["place"] & repeats.COPY == 0].groupby("key").size().to_dict() == {7: 2, 7 ^ 3: 1, 7 ^ 4: 1, 7 ^ 5: 1}
    assert (found["place"] & repeats.AGAIN != 0).all()
