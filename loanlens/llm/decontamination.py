"""Finding benchmark passages in training text with a positional inverted index.

The index stores the postings (document row, position) of every word that occurs in
the benchmark. A passage is searched from its rarest words: their postings are shifted
by the word's place in the passage, and only starts on which all of them agree are
looked at further. There the remaining words are intersected, which leaves the exact
occurrences. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.scratch import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that separate words: everything but digits and letters.
SEPARATORS = "".join(map(chr, range(0x80))).translate({ord(c): None for c in UPPER + LOWER + "0123456789"})


def words(text: str | Column) -> Column:
    """The words of a text in order: runs of ASCII digits, letters (lower-cased) and all non-ASCII."""
    plain = F.translate(text, UPPER + SEPARATORS, LOWER + " " * len(SEPARATORS))
    return F.array_remove(F.split(plain, " "), "")


def positional_index(documents: DataFrame, terms: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Stored postings of ``terms`` (distinct ``word``, ``term``) in every document.

    Columns: row (number of the document row), doc_id, n_words, pos, term. The
    first word of each row is kept even if it is no term (term is then null), and
    a row without words has a null pos, so the index knows every document.
    """
    split = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), words(text).alias("words"))
    postings = split.select("row", "doc_id", F.coalesce(F.size("words"), F.lit(0)).alias("n_words"),
                            F.posexplode_outer("words").alias("pos", "word"))
    known = postings.join(terms, "word", "left").where(F.col("term").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
    return stored(known.select("row", "doc_id", "n_words", "pos", "term"), "postings")


def phrase_hits(index: DataFrame, passages: DataFrame, window: int = 13, rare: int = 3) -> DataFrame:
    """Every place where ``window`` consecutive words of a passage occur in a document.

    ``passages`` holds (item, j, term), one row per word; a passage of fewer words is
    searched as a whole. Returns (row, pos, item), one row per covered word and item.
    ``rare`` is how many of a window's rarest words must agree before the rest is read.
    """
    postings = index.where(F.col("term").isNotNull()).select("row", "pos", "term")
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    sized = passages.join(passages.groupBy("item").agg(F.count("*").alias("size")), "item").withColumn(
        "need", F.least(F.lit(window), F.col("size")))
    spread = sized.join(counts, "term").select(
        "*", F.explode(F.sequence(F.greatest(F.lit(0), F.col("j") - F.col("need") + 1),
                                  F.least(F.col("j"), F.col("size") - F.col("need")))).alias("start"))
    rarity = Window.partitionBy("item", "start").orderBy("n", "j")
    seeds = stored(
        spread.withColumn("rank", F.row_number().over(rarity)).where(F.col("rank") <= rare)
        .select("item", "j", "term", F.least(F.lit(rare), F.col("need")).alias("agree")).distinct(), "seeds")

    shifted = postings.join(seeds, "term").select("row", (F.col("pos") - F.col("j")).alias("at"), "item", "agree")
    starts = stored(
        shifted.groupBy("row", "at", "item").agg(F.count("*").alias("n"), F.max("agree").alias("agree"))
        .where(F.col("n") >= F.col("agree")).select("row", "at", "item"), "starts")

    read = postings.join(stored(starts.select("row").distinct(), "rows"), "row", "left_semi")
    expected = starts.join(sized.select("item", "j", "term", "need"), "item").withColumn("pos", F.col("at") + F.col("j"))
    found = expected.join(read, ["row", "pos", "term"])
    line = Window.partitionBy("row", "item", "at").orderBy("j")
    runs = found.withColumn("run", F.col("j") - F.row_number().over(line))
    whole = Window.partitionBy("row", "item", "at", "run")
    return (
        runs.withColumn("length", F.count("*").over(whole)).where(F.col("length") >= F.col("need"))
        .select("row", "pos", "item").distinct()
    )


def near_hits(index: DataFrame, pairs: DataFrame, within: int) -> DataFrame:
    """Places where two terms stand at most ``within`` words apart, in either order.

    ``pairs`` holds (item, first, second) as terms; returns (row, item, pos, other).
    Positions are grouped in blocks of that width, so a posting meets only the
    postings of its own and the two neighbouring blocks.
    """
    postings = index.where(F.col("term").isNotNull()).select("row", "pos", "term")
    block = F.floor(F.col("pos") / within)
    firsts = postings.join(pairs, postings["term"] == pairs["first"]).select(
        "row", "item", "second", "pos", F.explode(F.array(block - 1, block, block + 1)).alias("block"))
    others = postings.select("row", F.col("pos").alias("other"), F.col("term").alias("second"), block.alias("block"))
    return firsts.join(others, ["row", "second", "block"]).where(
        (F.col("pos") != F.col("other")) & (F.abs(F.col("pos") - F.col("other")) <= within)
    ).select("row", "item", "pos", "other")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5,
                  doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """One row per document row: doc_id, n_words, n_hit, items and contaminated.

    ``n_hit`` counts words inside any occurrence of ``window`` consecutive benchmark
    words, ``items`` lists the ids (as sorted strings) of the items that occur, and a
    document is contaminated if at least ``percent`` of its words are hit. Null and
    empty texts have no words and are never contaminated; a benchmark text without
    words matches nothing. An item with a null id counts like any other but is not
    listed. Repeated items and repeated documents are treated row by row.
    """
    passages = benchmark.select(
        F.monotonically_increasing_id().alias("item"), F.col(item_id).cast("string").alias("item_id"),
        words(item_text).alias("words"),
    ).select("item", "item_id", F.posexplode("words").alias("j", "word"))
    vocabulary = stored(
        passages.select("word").distinct().select("word", F.xxhash64("word").alias("term")), "terms")
    passages = stored(passages.join(vocabulary, "word").select("item", "item_id", "j", "term"), "passages")
    index = positional_index(documents, vocabulary, doc_id, text)

    hits = stored(phrase_hits(index, passages.drop("item_id"), window), "hits")
    names = passages.select("item", "item_id").distinct()
    n_hit = hits.select("row", "pos").distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    items = (
        hits.select("row", "item").distinct().join(names, "item").groupBy("row")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    total = F.col("n_words").cast("bigint")
    return (
        index.where(F.coalesce("pos", F.lit(0)) == 0).join(n_hit, "row", "left").join(items, "row", "left")
        .select("row", "doc_id", total.alias("n_words"), hit.alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                ((hit > 0) & (100 * hit >= percent * total)).alias("contaminated"))
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without the contaminated rows; see ``contamination`` for the rule.

    A column named ``_row`` is replaced and left out.
    """
    numbered = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    judged = contamination(numbered, benchmark, window, percent, "_row", text)
    rejected = judged.where("contaminated").select(F.col("doc_id").alias("_row"))
    return numbered.join(rejected, "_row", "left_anti").drop("_row")
