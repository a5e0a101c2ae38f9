"""Which licence each file of a tree is under.

Passages that speak of licences are compared with known notices by the cosine of their
TF-IDF word weights. A file with a matching passage has that licence; any other inherits
from the nearest directory above it that has a licence file or whose own files all state
the same one. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.scratch import stored

GPL_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: Notices and standard headers by which files state their licence, and the titles of the licence texts.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "GNU General Public License Version 3, 29 June 2007", GPL_HEADER.format("General Public License", 3)],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                "GNU General Public License Version 2, June 1991", GPL_HEADER.format("General Public License", 2)],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3",
                 "GNU Lesser General Public License Version 3, 29 June 2007", GPL_HEADER.format("Lesser General Public License", 3)],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1",
                 "GNU Lesser General Public License Version 2.1, February 1999", GPL_HEADER.format("Lesser General Public License", 2.1)],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3",
                 "GNU Affero General Public License Version 3, 19 November 2007", GPL_HEADER.format("Affero General Public License", 3)],
    # The sentence that both BSD licences share stands for the longer one; the shorter is told by its title.
    "BSD-2-Clause": ["BSD 2-Clause License", "Released under the BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted",
                     "Released under the BSD License"],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0"],
    "EPL-2.0": ["Eclipse Public License - v 2.0",
                "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "ISC": ["Released under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any "
            "purpose with or without fee is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["Released under CC0 1.0", "dedicated to the public domain under CC0 1.0"],
}
MENTION = r"(?i)licen[cs]e|permission is hereby|hereby granted|redistribution and use|public domain"
#: The first words of what ``MENTION`` looks for: a group of lines with a mention has a line with one of them.
MENTION_START = r"(?i)licen[cs]e|permission|hereby|redistribution|public"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"
INLINE = r"(?i)</?(a|abbr|b|bdi|cite|code|em|font|i|mark|q|s|small|span|strong|sub|sup|u)(\s[^>]*)?>"
BREAKS = r"\n|<[^>]*>"
#: Numbers of neighbouring lines that are compared together.
LINES = (1, 2, 4, 6)


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.]+(?=\s|$)"), "")


def notice_table(spark: SparkSession, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """The notices as rows (licence, notice)."""
    rows = [(licence, notice) for licence, texts in notices.items() for notice in texts]
    return spark.createDataFrame(rows, "licence string, notice string")


def match_passages(passages: DataFrame, notices: DataFrame, least: float) -> DataFrame:
    """Per distinct ``passage`` the most similar notice: passage, licence, similarity.

    Word weights are counts times log(1 + N / n), where n of the N distinct passages and
    notices hold the word. Passages less similar than ``least`` to every notice are left
    out; of equally similar notices the first by name wins.
    """
    texts = passages.select(F.col("passage").alias("text")).union(notices.select("notice")).distinct()
    words = texts.select("text", F.explode(_terms(F.col("text"))).alias("term")).groupBy("text", "term").agg(
        F.count("*").alias("n"))
    seen = words.groupBy("term").agg(F.count("*").alias("texts"))
    total = texts.agg(F.count("*").alias("total"))
    # ``total`` is a single row.
    weighted = words.join(seen, "term").join(F.broadcast(total)).select(
        "text", "term", (F.col("n") * F.log(1 + F.col("total") / F.col("texts"))).alias("w"))
    norms = weighted.groupBy("text").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    weighted = stored(weighted.join(norms, "text").select("text", "term", (F.col("w") / F.col("norm")).alias("w")), "weights")
    known = notices.join(weighted, notices["notice"] == weighted["text"]).select(
        "licence", "notice", "term", F.col("w").alias("v"))
    return (
        weighted.join(known, "term").groupBy("text", "licence", "notice").agg(F.sum(F.col("w") * F.col("v")).alias("similarity"))
        .where(F.col("similarity") >= least).groupBy("text")
        .agg(F.min(F.struct(-F.round("similarity", 9), F.col("licence"), F.col("similarity"))).alias("best"))
        .select(F.col("text").alias("passage"), "best.licence", "best.similarity")
    )


def _passages(files: DataFrame, notices: DataFrame, text: Column) -> DataFrame:
    """``files`` with ``passages``: lines and groups of neighbouring lines that speak of licences.

    Tags within a line are taken out, others end it. Groups in which fewer than a third
    of the words occur in any notice are left out, as the rest outweighs the notice.
    """
    known = notices.select(F.explode(_terms(F.col("notice"))).alias("term")).agg(F.collect_set("term").alias("known"))
    lines = F.filter(F.transform(F.split(F.regexp_replace(text, INLINE, ""), BREAKS), lambda p: F.trim(p)), lambda p: p != "")
    marked = F.filter(F.transform("lines", lambda p, i: F.when(p.rlike(MENTION_START), i)), lambda i: i.isNotNull())

    def groups(n: int) -> Column:
        starts = F.array_distinct(F.flatten(F.transform("marked", lambda i: F.sequence(F.greatest(i - n + 1, F.lit(0)), i))))
        joined = F.transform(starts, lambda i: F.array_join(F.slice("lines", i + 1, F.lit(n)), " "))
        told = F.filter(joined, lambda p: p.rlike(MENTION))
        return told if n == 1 else F.filter(told, lambda p: F.aggregate(
            _terms(p), F.lit(0), lambda lead, w: lead + F.when(F.array_contains("known", w), 2).otherwise(-1)) >= 0)

    # ``known`` is a single row.
    return files.withColumn("lines", lines).withColumn("marked", marked).crossJoin(F.broadcast(known)).withColumn(
        "passages", F.array_distinct(F.concat(*(groups(n) for n in LINES)))).drop("lines", "marked", "known")


def url_path(url: str | Column) -> Column:
    """Host and path of a URL, without scheme, query, fragment or a closing slash."""
    return F.regexp_replace(F.regexp_replace(url, r"^[a-zA-Z]+://|[?#].*$", ""), "/+$", "")


def scan(files: DataFrame, notices: DataFrame, least: float = 0.6, file_id: str = "file_id", path: str = "path",
         text: str = "text") -> DataFrame:
    """One row per file: file_id, path, licence, similarity and origin.

    ``origin`` is the file's path if it states the licence itself, the directory it
    inherits from, or null if there is none; ``similarity`` is null unless its own.
    A file with several notices has the most similar one. Null paths inherit nothing,
    null texts state nothing. Repeated rows stay.
    """
    rows = files.select(F.monotonically_increasing_id().alias("row"), F.col(file_id).alias("file_id"),
                        F.col(path).alias("path"), F.col(text).alias("text"))
    rows = stored(_passages(rows, notices, F.col("text")).drop("text"), "mentions")
    stated = rows.select("row", "path", F.explode("passages").alias("passage"))
    matches = match_passages(stated.select("passage").distinct(), notices, least)
    own = stored(stated.join(matches, "passage").groupBy("row", "path").agg(
        F.min(F.struct(-F.col("similarity"), F.col("licence"))).alias("best")
    ).select("row", "path", "best.licence", (-F.col("best.col1")).alias("similarity")), "own")

    name, folder = F.element_at(F.split("path", "/"), -1), F.regexp_replace("path", "/?[^/]*$", "")
    inside = own.where(F.col("path").isNotNull()).select(folder.alias("folder"), "licence", name.rlike(LICENCE_FILE).alias("is_file"))
    chosen = inside.groupBy("folder").agg(
        F.min(F.when(F.col("is_file"), F.col("licence"))).alias("by_file"),
        F.min("licence").alias("low"), F.max("licence").alias("high"),
    ).select("folder", F.coalesce("by_file", F.when(F.col("low") == F.col("high"), F.col("low"))).alias("inherited"))
    chosen = chosen.where(F.col("inherited").isNotNull() & (F.col("folder") != ""))

    parts = F.split("path", "/")
    above = rows.join(own.select("row"), "row", "left_anti").where(F.size(parts) > 1).select(
        "row", F.explode(F.sequence(F.lit(1), F.size(parts) - 1)).alias("depth"), parts.alias("parts")
    ).select("row", "depth", F.array_join(F.slice("parts", 1, F.col("depth")), "/").alias("folder"))
    nearest = above.join(chosen, "folder").groupBy("row").agg(
        F.max(F.struct("depth", "folder", "inherited")).alias("from"))
    return (
        rows.select("row", "file_id", "path").join(own.drop("path"), "row", "left").join(nearest, "row", "left")
        .select("file_id", "path", F.coalesce("licence", "from.inherited").alias("licence"), "similarity",
                F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("from.folder")).alias("origin"))
    )
