"""Ambiguous borrowers and the exclusion list scoring leaves out.

A borrower key is a fingerprint, not an identity, so a key that occurs on
more than one row of a one-row-per-borrower table is ambiguous and is set
aside. The caller can add keys of their own.

Scale notes: the repeated-key test is one hash aggregate over the union of
the keys (partial counts are combined map-side, so a key holding a third of
all rows costs one row per map task). Removing listed keys is a ``left_anti``
join with no hint: adaptive execution broadcasts the list when its measured
size is small and otherwise runs a sort-merge anti join, splitting skewed
partitions of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.keys import packed, unpacked


def repeated_members(*tables: DataFrame) -> DataFrame:
    """Distinct keys that occur on more than one row of any one of ``tables``.

    Each table is counted on its own; one aggregation covers all of them.
    """
    tagged = None
    for index, table in enumerate(tables):
        part = table.select("member_id", F.lit(index).alias("source"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = (
        tagged.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(*[F.count_if(F.col("source") == i).alias(f"rows_{i}") for i in range(len(tables))])
    )
    most = F.greatest(*[F.col(f"rows_{i}") for i in range(len(tables))]) if len(tables) > 1 else F.col("rows_0")
    return counts.where(most > 1).select("member_id")


def key_counts(table: DataFrame) -> DataFrame:
    """Rows per borrower key, counted with map-side partial aggregation."""
    keys = table.where(F.col("member_id").isNotNull()).select(packed("member_id").alias("key"))
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).select(unpacked("key").alias("member_id"), "rows")


def single_rows(table: DataFrame) -> DataFrame:
    """The rows whose borrower key occurs once in ``table``, which has a key on every row.

    One aggregate counts the rows of a key and carries its values. It is combined
    before the shuffle, so a key holding a third of all rows moves one row per task.
    """
    others = [name for name in table.columns if name != "member_id"]
    counted = table.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("_rows"), *(F.any_value(F.col(name)).alias(name) for name in others))
    return counted.where(F.col("_rows") == 1).select(*table.columns)


def listed_members(member_exclusions: DataFrame) -> DataFrame:
    """Non-NULL keys of a caller's exclusion entries, exactly as stored."""
    return member_exclusions.where(F.col("member_id").isNotNull()).select("member_id")


def excluded_keys(repeated: DataFrame, member_exclusions: DataFrame) -> DataFrame:
    """Repeated keys and the caller's keys, possibly with duplicates.

    Enough for an anti join, which only asks whether a key is present, and
    cheaper than the de-duplicated list: the repeated keys are already
    grouped by key, so only the caller's entries need to move.
    """
    return repeated.select("member_id").unionByName(listed_members(member_exclusions))


def exclusion_list(repeated: DataFrame, member_exclusions: DataFrame) -> DataFrame:
    """One row per distinct non-NULL key that is repeated or listed by the caller."""
    return excluded_keys(repeated, member_exclusions).distinct()


def exclude(table: DataFrame, excluded: DataFrame) -> DataFrame:
    """Remove every row whose key is listed. NULLs in the list remove nothing, and a
    row with a NULL key stays (unlike ``NOT IN`` over a list holding a NULL)."""
    keys = excluded.where(F.col("member_id").isNotNull()).select("member_id")
    return table.join(keys, on="member_id", how="left_anti")


def dedupe_members(customers: DataFrame, delinquencies: DataFrame, details: DataFrame,
                   excluded: DataFrame) -> dict[str, DataFrame]:
    """The one-row-per-borrower tables: each input without repeated and excluded keys."""
    short = excluded.select(packed("member_id").alias("member_id"))

    def kept(table: DataFrame) -> DataFrame:
        rows = exclude(single_rows(table.withColumn("member_id", packed("member_id"))), short)
        return rows.withColumn("member_id", unpacked("member_id"))

    return {"customers_new": kept(customers), "delinquencies_new": kept(delinquencies), "record_details_new": kept(details)}


REPEATED_REASON = "repeated borrower key"
UNSPECIFIED_REASON = "unspecified"


def exclusion_reasons(repeated: DataFrame, member_exclusions: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Why the exclusion list holds its keys: per reason, distinct keys and how
    many of them match a borrower of the extract.

    Repeated keys count under one reason; each caller entry counts under its
    own reason text (NULL as 'unspecified'). A key can appear under several
    reasons. Keys are compared exactly as stored.
    """
    listed = member_exclusions.where(F.col("member_id").isNotNull()).select(
        "member_id", F.coalesce(F.col("reason"), F.lit(UNSPECIFIED_REASON)).alias("reason")
    )
    reasons = repeated.select("member_id", F.lit(REPEATED_REASON).alias("reason")).unionByName(listed).distinct()
    known = known_keys.select("member_id").distinct().select("member_id", F.lit(True).alias("known"))
    marked = reasons.join(known, on="member_id", how="left")
    return marked.groupBy("reason").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.coalesce(F.col("known"), F.lit(False))).alias("matching_borrowers"),
    )
