"""Repair of conversations and the trie of their beginnings, against plain searches over made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from loanlens.llm import prefix_trie, turn_repair
from loanlens.llm.digests import joined_digests

COLUMNS = "conv_id bigint, turn int, role string, text string, position string"


def made_up_turns(count: int, seed: int) -> list[tuple]:
    """Random short conversations with nulls, repeats, blanks and roles out of order."""
    draw = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "why", "Why?", " \n", "", None, "é. "]
    rows = []
    for conv_id in range(count):
        for turn in range(draw.randrange(1, 7)):
            row = (conv_id, draw.choice([turn, turn, turn + 1, None]), draw.choice(roles), draw.choice(texts), "x")
            rows += [row] * draw.choice([1, 1, 1, 2])
    return [*rows, (None, 0, "user", "Lost.", "x")]


def in_order(rows: list[tuple]) -> dict[int, list[tuple]]:
    found = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            found[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv_id: [(t if known else None, r, x) for known, t, r, x in sorted(turns)] for conv_id, turns in found.items()}


def faults(turns: list[tuple]) -> list[str | None]:
    seen, found = set(), []
    for _, role, text in turns:
        body = text.rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not body else "duplicate" if (role, text) in seen
                     else None if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns: list[tuple]) -> tuple[int, str, list[tuple]]:
    """Every sequence of edits by rising cost and audit, until one ends well."""
    follows = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    wrong, queue, done = faults(turns), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, kept = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, list(kept)
        if (at, last) in done:
            continue
        done.add((at, last))
        options = [(2, "I", at, name[0], (name, "")) for name in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            options.append((3, "D", at + 1, last, None))
            if wrong[at] in (None, "truncated"):
                late = wrong[at] is not None
                options.append((late, "K", at + 1, role[:1], (role, text)))
                options += [(2 + late, "R", at + 1, name[0], (name, text)) for name in ("user", "assistant")]
        for more, edit, following, initial, turn in options:
            if turn is None or initial in follows[last]:
                heapq.heappush(queue, (cost + more, audit + edit, following, initial, kept + ((turn,) if turn else ())))


def test_repairs_equal_a_plain_search(spark):
    rows = made_up_turns(150, 3)
    turns = turn_repair.examine(spark.createDataFrame(rows, COLUMNS)).cache()
    plans = turn_repair.plan(turns)
    repaired = defaultdict(list)
    for row in turn_repair.apply(turns, plans).orderBy("conv_id", "position").collect():
        repaired[row.conv_id].append((row.role, row.text))
    found = {row.conv_id: row for row in plans.collect()}
    expected = in_order(rows)
    assert found.keys() == expected.keys()
    for conv_id, given in expected.items():
        row, wrong = found[conv_id], faults(given)
        cost, audit, kept = cheapest(given)
        assert (row.cost, row.audit, repaired[conv_id]) == (cost, audit, kept)
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(wrong.count, ("blank", "duplicate", "truncated")))
        initials = [role[:1] for _, role, _ in given]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {turn for turn, _, _ in given if turn is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_a_long_conversation_is_repaired(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "x") for i in range(3001)]
    turns = turn_repair.examine(spark.createDataFrame(rows, COLUMNS))
    row = turn_repair.plan(turns).first()
    assert (row.cost, row.audit) == (2, "K" * 3001 + "I")


@pytest.mark.parametrize("shards", ["1", "8", "23"])
def test_trie_equals_brute_force(spark, shards):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        rows = made_up_turns(120, 4)
        # A third of the conversations are the same, so that they fill several shards.
        rows += [(1000 + i, turn, "user", "Same.", "x") for i in range(60) for turn in range(3)]
        ids = spark.createDataFrame([(5000,), (5001,), (3,), (3,), (None,)], "conv_id bigint")
        nodes, ends = prefix_trie.build(spark.createDataFrame(rows, COLUMNS), ids)
        digests = joined_digests(ends.selectExpr("node", "first", "array_join(members, ',') ids"), "node", "first", "ids", ",", "ends")
        found = {(r.conv_id, r.depth): r for r in nodes.join(digests, "node", "left").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

    paths = {conv_id: tuple(turn[1:] for turn in turns) for conv_id, turns in in_order(rows).items()} | {5000: (), 5001: ()}
    members, children, leaves, saved = defaultdict(list), defaultdict(set), defaultdict(int), defaultdict(int)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    assert len(found) == len(members) == nodes.count()
    for node, inside in members.items():
        row = found[inside[0], len(node)]
        ending = [str(c) for c in inside if paths[c] == node]
        assert row.parent_conv_id == (members[node[:-1]][0] if node else None)
        assert (row.n_convs, row.n_children, row.n_leaves, row.saved_tokens) == (
            len(inside), len(children[node]), leaves[node], saved[node])
        assert row.ends == (hashlib.sha256(",".join(ending).encode()).hexdigest() if ending else None)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], COLUMNS)
    turns = turn_repair.examine(empty)
    assert turn_repair.apply(turns, turn_repair.plan(turns)).count() == 0
    nodes, ends = prefix_trie.build(empty)
    assert nodes.count() == ends.count() == 0
