"""Borrower keys that may belong to one person, and sketches of how many borrowers a period has."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.values import money, month_number
from loanlens.sources.catalog import new_version
from loanlens.sources.storage import write_parquet

# Two incomes agree if the lower is at least this share of the higher, in percent.
INCOME_AGREEMENT = 90
HOUSEHOLD = ["zip_code", "addr_state", "home_ownership"]
# Registers of a sketch as a power of two: a standard error of 0.6%, in 32 KB a month.
SKETCH_SIZE = 15


def _kept(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to a new folder within ``folder`` and read back, so that later steps don't repeat it."""
    path = f"{folder}/{new_version()}"
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def similar_titles(titles: DataFrame) -> DataFrame:
    """(title, forms): what each distinct title has in common with titles one character apart.

    Two titles are at most one character apart if they are equal once each gave up at most one
    character at the same place. Only such forms that several titles have are returned, and
    titles and forms are named by their hashes.
    """
    length = F.char_length("title")

    def form(place, dropped: int):
        return F.xxhash64(F.substring("title", F.lit(1), place), F.substring("title", place + 1 + dropped, length))

    forms = F.array_distinct(F.concat(F.transform(F.sequence(F.lit(0), length), lambda i: form(i, 0)),
                                      F.transform(F.sequence(F.lit(0), length - 1), lambda i: form(i, 1))))
    filed = titles.select("title").distinct().select(F.xxhash64("title").alias("hash"), F.explode(forms).alias("form"))
    shared = filed.groupBy("form").agg(F.collect_list("hash").alias("titles")).where(F.size("titles") > 1)
    return shared.select("form", F.explode("titles").alias("title")).groupBy("title").agg(F.collect_list("form").alias("forms"))


def borrower_rows(keyed: DataFrame) -> DataFrame:
    """Every raw row's borrower key and, if it can link borrowers, its ``cell``, household, title and income.

    A cell holds the rows of one household and title in a band of incomes so narrow that all of them agree.
    """
    title, income = F.trim(F.lower("emp_title")), money("annual_inc")
    known = (income > 0) & (title != "")
    for name in HOUSEHOLD:
        known = known & F.col(name).isNotNull()
    # A little narrower than the largest agreeable gap, so that rounding never puts too distant incomes in one band.
    band = F.floor(F.log(income.cast("double")) / (-0.999 * math.log(INCOME_AGREEMENT / 100)))
    return keyed.select("member_id", F.when(known, F.xxhash64(*HOUSEHOLD, title, band)).alias("cell"),
                        F.xxhash64(*HOUSEHOLD).alias("household"), title.alias("title"), income.alias("income"))


def similar_cells(rows: DataFrame, folder: str) -> DataFrame:
    """Links (a, b) between cells, enough to connect all that hold agreeing rows.

    Of the cells of one household that share a form of their titles, each only needs a link to
    the one that reaches the highest income of those that begin lower. There are few such cells,
    however many borrowers they hold.
    """
    rows = rows.where(F.col("cell").isNotNull())
    cells = _kept(rows.groupBy("cell").agg(
        F.any_value("household").alias("household"), F.any_value(F.xxhash64("title")).alias("title"),
        F.min("income").alias("low"), F.max("income").alias("high")), folder)
    forms = F.concat(F.array("title"), F.coalesce("forms", F.array().cast("array<bigint>")))
    filed = cells.join(similar_titles(rows), "title", "left").select(
        "cell", "low", "high", "household", F.explode(forms).alias("form")).select(
        F.xxhash64("household", "form").alias("place"), "low", F.struct("high", "cell").alias("reach"))
    lower = Window.partitionBy("place").orderBy("low", "reach").rowsBetween(Window.unboundedPreceding, -1)
    met = filed.withColumn("widest", F.max("reach").over(lower)).where(
        F.col("widest.high") * 100 >= F.col("low") * INCOME_AGREEMENT)
    return met.select(F.col("widest.cell").alias("a"), F.col("reach.cell").alias("b")).distinct()


def connected_groups(links: DataFrame, folder: str) -> DataFrame:
    """(key, label) of every linked key: the smallest key it reaches over links (a, b).

    Each round lowers the label of both ends of a link, and of the keys that these labels
    name, to the lower of the two labels; then every key takes the label of its label. Paths
    so shrink by a factor each round. Every round is written to ``folder``, so a lost executor
    repeats one round at most.
    """
    links = _kept(links, folder)
    labels = links.select(F.explode(F.array("a", "b")).alias("key")).distinct().withColumn("label", F.col("key"))
    while True:
        ends = [labels.select(F.col("key").alias(x), F.col("label").alias(f"label_{x}")) for x in "ab"]
        uneven = _kept(links.join(ends[0], "a").join(ends[1], "b").where("label_a != label_b"), folder)
        if uneven.isEmpty():
            return labels
        lowered = uneven.select(F.explode(F.array("a", "b", "label_a", "label_b")).alias("key"),
                                F.least("label_a", "label_b").alias("label"))
        labels = labels.union(lowered).groupBy("key").agg(F.min("label").alias("label"))
        named = labels.select(F.col("key").alias("label"), F.col("label").alias("next"))
        labels = _kept(labels.join(named, "label").select("key", F.col("next").alias("label")), folder)


def linked_borrowers(keyed: DataFrame, folder: str) -> DataFrame:
    """Every borrower key with the group of keys it is linked to, directly or through others, and the group's size.

    Borrowers are linked if a row of each agree: household columns are equal, incomes within ten
    percent and job titles at most one character apart. Rows are taken together in cells, and
    groups are found among the cells.
    """
    rows = borrower_rows(keyed)
    members = _kept(rows.groupBy("member_id").agg(F.sort_array(F.collect_set("cell")).alias("cells")).select(
        "member_id", F.try_element_at("cells", F.lit(1)).alias("cell"), "cells"), folder)
    # A key may stand for several different rows; it connects their cells.
    same = members.where(F.size("cells") > 1).select(F.col("cell").alias("a"), F.explode("cells").alias("b")).where("a != b")
    labels = connected_groups(similar_cells(rows, folder).union(same), folder)
    known = members.where(F.col("cell").isNotNull())
    cells = known.groupBy("cell").agg(F.min("member_id").alias("first"), F.count(F.lit(1)).alias("n")).join(
        labels.withColumnRenamed("key", "cell"), "cell", "left").withColumn("label", F.coalesce("label", "cell"))
    cells = _kept(cells, folder)
    groups = cells.groupBy("label").agg(F.min("first").alias("group_id"), F.sum("n").alias("members"))
    found = known.select("member_id", "cell").join(cells.select("cell", "label").join(groups, "label"), "cell")
    alone = members.where(F.col("cell").isNull()).select("member_id", F.col("member_id").alias("group_id"), F.lit(1).cast("bigint").alias("members"))
    return found.select("member_id", "group_id", "members").union(alone)


def monthly_sketches(keyed: DataFrame) -> DataFrame:
    """One sketch of the borrowers of each issue month (its number since year 0); unknown months are left out."""
    return keyed.select(month_number("issue_d").alias("month"), "member_id").where(F.col("month").isNotNull()).groupBy(
        "month").agg(F.hll_sketch_agg("member_id", SKETCH_SIZE).alias("borrowers"))


def borrowers_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated distinct borrowers (``members``) of the months from ``first`` to ``last``, both as 'Jan-2019'."""
    inside = F.col("month").between(month_number(F.lit(first)), month_number(F.lit(last)))
    found = sketches.where(inside).agg(F.hll_sketch_estimate(F.hll_union_agg("borrowers")).alias("members"))
    return found.select(F.coalesce("members", F.lit(0)).alias("members"))


def members_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct borrowers of each issue month, of the twelve months ending with it, and up to it.

    The windows see one row per calendar month, however many loans there are.
    """
    in_order = Window.orderBy("month")

    def over(window) -> F.Column:
        return F.hll_sketch_estimate(F.hll_union_agg("borrowers").over(window))

    return sketches.select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
        F.hll_sketch_estimate("borrowers").alias("members_month"),
        over(in_order.rangeBetween(-11, 0)).alias("members_year"),
        over(in_order.rangeBetween(Window.unboundedPreceding, 0)).alias("members_to_date"))
