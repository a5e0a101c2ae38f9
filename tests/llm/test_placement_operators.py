"""Vectors, shards and licences, on small made-up rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from loanlens.llm import embeddings, licences, sharding


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    base = draw.standard_normal((40, 64))
    near = base[:20] + 0.15 * draw.standard_normal((20, 64))
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), None, [0.0] * 64, [math.nan] * 64, [None, 1.0], [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>")
    found = {r.vec_id: r for r in embeddings.near_duplicates(rows).collect()}
    unit = np.float32(vectors[:61]).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9) & ~np.eye(61, dtype=bool)
    assert [found[i].n_links for i in range(61)] == links.sum(1).tolist()
    assert [found[i].n_links for i in range(61, 66)] == [0] * 5
    assert found[60].component_id == found[20 + 20].component_id == 0 and not found[60].kept
    assert all(found[i].kept for i in range(61, 66))


def test_links_are_found_at_any_length(spark):
    draw, rows, expected = np.random.default_rng(6), [], {}
    for size in (2, 8, 16, 24, 32, 64):
        base = draw.standard_normal((60, size))
        close = base + 0.4 * np.linalg.norm(base, axis=1, keepdims=True) * draw.standard_normal((60, size)) / size**0.5
        x = np.float32(np.r_[base, close])
        unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
        expected[size] = int((unit @ unit.T >= 0.9).sum()) - len(x)
        rows += [(1000 * size + i, v) for i, v in enumerate(x.tolist())]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    links = dict(found.selectExpr("vec_id div 1000 AS size", "n_links").groupBy("size").sum("n_links").collect())
    assert all(0.9 * n <= links[size] <= n and n >= 20 for size, n in expected.items()), (links, expected)


def test_few_documents_move_when_a_shard_leaves():
    shards = [f"s{i}" for i in range(20)]
    before, after = sharding.lookup_table(shards, 5003), sharding.lookup_table(shards[:-1], 5003)
    shares = Counter(before.tolist())
    assert max(shares.values()) - min(shares.values()) <= 1
    stayed = before < 19
    assert (before[stayed] != after[stayed]).mean() < 0.1
    with pytest.raises(ValueError):
        sharding.lookup_table(shards, 5000)


def test_every_document_gets_one_shard(spark):
    docs = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "doc_id bigint, shard string")
    rows = sharding.place(docs, ["a", "b"], size=11).collect()
    assert len(rows) == 3 and len({r["shard"] for r in rows if r.doc_id == 1}) == 1


def test_licences_are_stated_or_inherited(spark):
    files = spark.createDataFrame([
        (1, "lib/LICENSE", "Released under the MIT License."),
        (2, "lib/a/code.py", "x = 1"),
        (3, "lib/a/own.py", "# Licensed under the Apache License, Version 2.0.\nx = 2"),
        (4, "other/readme", None),
        (5, None, "no licence here at all"),
        (6, "lib/b/c/deep.py", ""),
    ], "file_id bigint, path string, text string")
    found = {r.file_id: (r.licence, r.origin) for r in licences.scan(files, licences.notice_table(spark)).collect()}
    assert found == {1: ("MIT", "lib/LICENSE"), 2: ("Apache-2.0", "lib/a"), 3: ("Apache-2.0", "lib/a/own.py"),
                     4: (None, None), 5: (None, None), 6: ("MIT", "lib")}


def test_licences_in_links_headers_and_licence_texts(spark):
    header = """# This program is free software{} you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation{} either version {} of the License, or
# (at your option) any later version."""
    title = "            GNU GENERAL PUBLIC LICENSE\n              Version {}\n\n Everyone is permitted to copy\n"
    texts = {
        "AGPL-3.0": ["# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU Affero "
                     "General Public License as published\n# by the Free Software Foundation, either version 3 of the License, or\n"
                     "# (at your option) any later version.\nimport os"],
        "LGPL-2.1": ["GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999\n\nCopyright (C) 1991, 1999"],
        "BSD-2-Clause": ["BSD 2-Clause License\n\nCopyright (c) 2020, A. Person\n\nRedistribution and use in source and binary forms, "
                         "with or without\nmodification, are permitted provided that the following conditions are met:"],
        "EPL-2.0": ["/*\nThis program and the accompanying materials are made\navailable under the terms of the Eclipse Public "
                    "License 2.0\nwhich is available at the address below\n*/"],
        "ISC": ["Copyright (c) 2020 A. Person\n\nPermission to use, copy, modify, and/or distribute this software for any\n"
                "purpose with or without fee is hereby granted, provided that the above\ncopyright notice appears in all copies."],
        "Unlicense": ["This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it."],
        "CC-BY-4.0": ['<p>Welcome</p><p>Licensed under <a rel="license" href="/by">CC BY 4.0</a></p><p>More</p>'],
        "GPL-3.0": ["import os\n" + header.format(":", ",", 3) + "\nx = 1", title.format("3, 29 June 2007")],
        "GPL-2.0": [header.format(";", ";", 2) + "\n\nx = 1", title.format("2, June 1991")],
    }
    rows = [(f"{licence} {i}", f"{licence}{i}/x", t) for licence, ts in texts.items() for i, t in enumerate(ts)]
    files = spark.createDataFrame(rows, "file_id string, path string, text string")
    found = {r.file_id: r.licence for r in licences.scan(files, licences.notice_table(spark)).collect()}
    assert found == {name: name.split()[0] for name, _, _ in rows}
