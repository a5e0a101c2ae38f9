"""Repair of conversation structure at the least cost.

A good conversation is an optional system turn, then user and assistant in turn. Each
turn is reduced to one letter for its role and fault, so a conversation is a short
signature. Read from the end, signatures that end alike share their states, as in an
automaton minimised from the end: sorted by their reverse, each signature only adds the
states that the one before it lacks. A state knows, for each position in the grammar,
what the rest of the conversation costs at best and the edit to begin with.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.scratch import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# Grammar positions: 0 before any turn, 1 after system, 2 after user, 3 after assistant.
EXPECTED = (("u", 2), ("u", 2), ("a", 3), ("u", 2))
ENDS = (0, 3)
REMOVABLE = "x"


def examine(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
            text: str = "text") -> DataFrame:
    """Every turn with its place in the conversation and its fault, stored for the steps that follow.

    Columns: conv_id, position (1 and on by turn, null first; equal turns by role and
    text), turn, role, text, fault and letter. The first that applies is the fault:
    ``blank`` without visible text, ``duplicate`` if role and text came before in the
    conversation, ``truncated`` if the text doesn't end in ``.``, ``!`` or ``?``. Null
    roles and texts count as empty. Rows without a conv_id belong to no conversation and are
    left out, as are other columns.
    """
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    visible, initial = F.rtrim("text", F.lit(WHITE_SPACE)), F.left("role", F.lit(1))
    faulty = (
        F.when(visible == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated"))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return stored(rows.withColumn("position", F.row_number().over(in_order)).withColumn("fault", faulty).select(
        "conv_id", "position", "turn", "role", "text", "fault",
        F.when(F.col("fault").isin("blank", "duplicate"), REMOVABLE)
        .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known).alias("letter")), "turns")


@cache
def _state(letter: str, rest: tuple[int, ...]) -> tuple[int, tuple[int, ...], tuple[tuple[str, int], ...]]:
    """The state before ``letter``, given the costs of the rest per grammar position.

    Returns the least of the new costs, the costs above it, and the edit and next grammar
    position to take. Equal costs go to the edit whose initial comes first. An empty letter
    is the end. Costs are relative, so few different states exist, however long the conversation.
    """
    best = []
    for place, (role, following) in enumerate(EXPECTED):
        if not letter:
            best.append((0 if place in ENDS else 99, "", place))
            continue
        options = [(COSTS[DELETE] + rest[place], DELETE, place)]
        if letter != REMOVABLE:
            late = letter.isupper()
            if letter.lower() == role:
                options.append((late + rest[following], KEEP, following))
            elif letter.lower() == "s" and place == 0:
                options.append((late + rest[1], KEEP, 1))
            options.append((COSTS[REROLE] + late + rest[following], REROLE, following))
        best.append(min(options))
    for _ in EXPECTED:
        best = [min(now, (COSTS[INSERT] + best[following][0], INSERT, following))
                for now, (_, following) in zip(best, EXPECTED)]
    least = min(cost for cost, _, _ in best)
    return least, tuple(cost - least for cost, _, _ in best), tuple(step[1:] for step in best)


def plan(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``examine``, and its cheapest repair.

    Columns: conv_id; gaps (turn numbers missing between the first and the last); blank,
    duplicate and truncated turns; illegal (neighbours whose roles may not follow each
    other); cost; audit, the initials of the edits in order: keep, rerole, delete, insert;
    and system, whether the repaired conversation begins with a system turn. Of equally cheap
    repairs the one whose audit comes first is taken. Blank and duplicate turns are always deleted.
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, costs, steps = _state("", ())
        # One state per letter of the current signature, the last turn's first.
        path, states = "", [(least, costs, steps)]
        for batch in batches:
            found = []
            for signature in batch.column("ending").to_pylist():
                shared = len(commonprefix([path, signature]))
                del states[shared + 1 :]
                for letter in signature[shared:]:
                    before, costs, _ = states[-1]
                    more, costs, steps = _state(letter, costs)
                    states.append((before + more, costs, steps))
                path = signature
                place, at, edits, system = 0, len(signature), [], False
                while states[at][2][place][0]:
                    edit, following = states[at][2][place]
                    edits.append(edit)
                    system |= following == 1 and edit == KEEP
                    at -= edit != INSERT
                    place = following
                found.append((states[-1][0] + states[-1][1][0], "".join(edits), system))
            cost, audit, system = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in counts), pa.array(cost, pa.int64()), pa.array(audit, pa.string()),
                 pa.array(system, pa.bool_())], names=[*counts, "cost", "audit", "system"])

    in_order = Window.partitionBy("conv_id").orderBy("position")
    initial, turn = F.left("role", F.lit(1)), F.col("turn")
    pair = F.concat(F.lag(initial).over(in_order), initial)
    letters = F.array_sort(F.collect_list(F.struct("position", "letter")))

    def count(condition) -> F.Column:
        return F.coalesce(F.count_if(condition), F.lit(0))

    conversations = (
        turns.withColumn("illegal", ~pair.isin("su", "ua", "au"))
        .withColumn("new", turn.isNotNull() & ~turn.eqNullSafe(F.lag("turn").over(in_order)))
        .groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - count(F.col("new")), F.lit(0)).cast("bigint").alias("gaps"),
            *(count(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
            count(F.col("illegal")).alias("illegal"),
            F.reverse(F.array_join(F.transform(letters, lambda x: x["letter"]), "")).alias("ending"))
    )
    counts = [c for c in conversations.columns if c != "ending"]
    # With the id in the range key, a signature that very many conversations share is split too.
    by_ending = conversations.repartitionByRange("ending", "conv_id").sortWithinPartitions("ending")
    schema = conversations.drop("ending").withColumns(
        {"cost": F.lit(0).cast("bigint"), "audit": F.lit(""), "system": F.lit(True)}).schema
    return by_ending.mapInArrow(solve, schema)


def apply(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, position, turn, role, text and edit.

    ``turns`` come from ``examine``, ``plans`` from ``plan``. Inserted turns have an empty
    text and a null turn number. Conversations of which nothing is left are absent.
    """
    in_order = Window.partitionBy("conv_id").orderBy("step")
    edit = F.col("edit")
    steps = plans.select("conv_id", "system", F.posexplode(F.split("audit", "")).alias("step", "edit")).where(edit != "")
    placed = steps.select(
        "conv_id", "edit", "system",
        F.when(edit != INSERT, F.count_if(edit != INSERT).over(in_order)).cast("int").alias("position"),
        F.count_if(edit != DELETE).over(in_order).cast("int").alias("place")).where(edit != DELETE)
    role = F.when((F.col("place") - F.col("system").cast("int")) % 2 == 1, "user").otherwise("assistant")
    return placed.join(turns, ["conv_id", "position"], "left").select(
        "conv_id", F.col("place").alias("position"), "turn",
        F.when(edit == KEEP, F.col("role")).otherwise(role).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "edit")
