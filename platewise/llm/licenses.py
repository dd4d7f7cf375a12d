"""Search of documents for licence statements and licence texts.

Texts are cut into overlapping windows of words, twice as long as the notices
sought there.  A window's least shingle hashes are its bands, and a notice that
has one of them too is retrieved; the share of the notice's shingles found in the
window decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How licences are named after words such as "licensed under the".
NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License", "GNU AGPL v3", "AGPLv3 license"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache-2.0 license"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "GPL": ("GNU General Public License", "GNU GPL license"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2 license"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3 license"),
    "ISC": ("ISC License",),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL license"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
}
OPENINGS = ("licensed under the", "released under the", "distributed under the", "available under the", "published under the")
#: Identifiers in machine-readable tags of source files.
TAGGED = (
    "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0",
    "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense",
)
#: Conditions of Creative Commons licences, and their versions with the legal area.
CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
VERSIONS = {"4.0": "International", "3.0": "Unported"}
#: Sentences of file headers and of the licence texts themselves.
SENTENCES = (
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("GPL-2.0", "the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear"),
    ("LGPL", "under the terms of the GNU Lesser General Public License"),
    ("LGPL", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)


def usual_notices() -> list[tuple[str, str]]:
    """(licence, notice) of the ways in which texts usually declare their licence.  All
    short ones speak of a license, a word that rules out most texts."""
    stated = [(name, f"{opening} {x}") for name, forms in NAMES.items() for x in forms for opening in OPENINGS]
    out = [(name, notice) for name, notice in stated if "license" in notice.lower()]
    out += [(name, f"SPDX-License-Identifier: {name}") for name in TAGGED]
    for short, long in CONDITIONS.items():
        for version, area in VERSIONS.items():
            forms = (f"Creative Commons {long} {version} {area}", f"licensed under CC {short} {version}", f"CC {short} {version} license")
            out += [(f"CC-{short}-{version}", x) for x in forms]
    return out + list(SENTENCES)


SHINGLE = 5
#: Longest notice, in words, of the shortest windows; each further class takes notices
#: of up to twice the length.
SHORTEST = 16
#: A window of ``SHORTEST`` has fewer shingles than this, so there a match always
#: collides.  In a longer one at least a sixth of the shingles belong to the match, or
#: a fifth where they are many: all its bands miss them in under 1 of 5,000 cases.
BANDS = 48


def _shingles(words: Column, size: int) -> Column:
    """The hashes of all runs of ``size`` words, in order."""
    last = F.size(words) - size
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[words[i + k] for k in range(size)]))
    return F.when(last >= 0, runs).otherwise(F.array().cast("array<long>"))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def anchors(notice: str, percent: int, shared: frozenset[str] = frozenset()) -> set[str]:
    """Words of which a text must hold one to match a notice: together they stand
    in more of its shingles than a match may lack.  Long words come first, and before
    them those that many notices share, so that a search for many needs few and rare
    words."""
    words = re.findall(r"[^\W_]+", notice.lower())
    size = min(SHINGLE, len(words))
    runs = [set(words[i : i + size]) for i in range(len(words) - size + 1)]
    spare = (100 - percent) * len(runs)
    found: set[str] = set()
    held = 0
    while runs and held * 100 <= spare:
        gain = Counter(word for run in runs for word in run)
        enough = [word for word in gain if (held + gain[word]) * 100 > spare]
        if enough:
            word = max(enough, key=lambda x: (x in shared, len(x), x))
        else:
            word = max(gain, key=lambda x: (gain[x], len(x), x))
        found.add(word)
        held += gain[word]
        runs = [run for run in runs if word not in run]
    return found


def _templates(spark: SparkSession, notices: Sequence[tuple[str, str]]) -> DataFrame:
    """(id, license, stride, size, shingles) of each notice: the longest notice of its
    class and the words of its shingles."""
    rows = [(i, name, notice) for i, (name, notice) in enumerate(notices)]
    words = spark.createDataFrame(rows, "id int, license string, notice string").withColumn("words", _words(F.col("notice")))
    length = F.size("words")
    stride = F.greatest(F.lit(SHORTEST), F.pow(2, F.ceil(F.log2(length))).cast("int"))
    sizes = F.when(length >= SHINGLE, _shingles(F.col("words"), SHINGLE))
    for size in range(1, SHINGLE):
        sizes = sizes.when(length == size, _shingles(F.col("words"), size))
    return words.select(
        "id", "license", stride.alias("stride"), F.least(length, F.lit(SHINGLE)).alias("size"), F.array_distinct(sizes).alias("shingles")
    )


def find_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] | None = None,
    key: str = "doc_id",
    text: str = "text",
    percent: int = 80,
) -> DataFrame:
    """(key, license, containment, first_word, n_places) for each licence whose
    notice a document holds.

    ``notices`` pairs licence names with texts of any length, from a tag to a whole
    licence; a licence may have several (``usual_notices`` by default).  Case and
    punctuation are ignored.  ``containment`` is the largest share of a notice's
    5-word shingles that a window holds, at least ``percent`` of 100; a notice of fewer
    words is one shingle.  ``first_word`` is the first such window's place and
    ``n_places`` the number of such windows; a notice may meet two overlapping ones and
    then counts twice.  A notice is left out where another licence's notice explains
    it: when that one holds all its shingles found in the document, and more of them.

    Null and empty texts hold none.  Rows of the same key count as one document.
    """
    notices = usual_notices() if notices is None else notices
    templates = _templates(docs.sparkSession, notices)
    held = templates.collect()  # as many rows as the caller gave notices
    empty = [r["license"] for r in held if not r["shingles"]]
    if empty:
        raise ValueError(f"notices without words: {empty}")
    uses = Counter(word for _, notice in notices for word in set(re.findall(r"[^\W_]+", notice.lower())))
    shared = frozenset(word for word, n in uses.items() if len(word) > 5 and n * 3 > len(notices))
    words = set().union(*(anchors(notice, percent, shared) for _, notice in notices))
    words = sorted(x for x in words if not any(y in x for y in words - {x}))
    sizes = sorted({r["size"] for r in held})

    # Outer explodes of one-element arrays keep the optimizer from working out a
    # column again for each of its uses; one-element arrays name a value in it.
    lowered = docs.select(F.col(key), F.explode_outer(F.array(F.lower(F.col(text)))).alias("lower"))
    source = lowered.where(reduce(or_, [F.col("lower").contains(x) for x in words])).select(
        key,
        F.explode_outer(
            F.transform(F.array(_words(F.col("lower"))), lambda x: F.struct(*[_shingles(x, n).alias(f"of{n}") for n in sizes]))
        ).alias("shingles"),
    )

    def windows(stride: int, size: int) -> Column:
        """The windows of a class that have a band in common with one of its notices."""
        every = F.col(f"shingles.of{size}")
        sought = sorted({h for r in held if (r["stride"], r["size"]) == (stride, size) for h in r["shingles"]})

        def window(i: Column) -> Column:
            return F.slice(every, i + 1, 2 * stride - size + 1)

        def bands(i: Column) -> Column:
            return F.slice(F.array_sort(F.array_distinct(window(i))), 1, BANDS)

        starts = F.sequence(F.lit(0), F.greatest(F.size(every) - 1, F.lit(0)), F.lit(stride))
        return F.transform(
            F.filter(starts, lambda i: F.exists(bands(i), lambda band: band.isin(sought))),
            lambda i: F.struct(
                F.lit(stride).alias("stride"), F.lit(size).alias("size"),
                i.alias("first_word"), bands(i).alias("bands"), window(i).alias("window"),
            ),
        )

    classes = sorted({(r["stride"], r["size"]) for r in held})
    found = source.select(key, F.explode(F.concat(*[windows(*x) for x in classes])).alias("x")).select(key, "x.*")
    matches = (
        found.join(F.broadcast(templates), ["stride", "size"])
        .where(F.arrays_overlap("shingles", "bands"))
        .select(key, "id", "license", "first_word", F.array_intersect("shingles", "window").alias("held"), F.size("shingles").alias("n"))
        .where(F.size("held") * 100 >= percent * F.col("n"))
    )
    best = matches.groupBy(key, "id", "license").agg(
        F.max(F.size("held") / F.col("n")).alias("share"),
        F.max_by("held", F.size("held")).alias("held"),
        F.min("first_word").alias("first_word"),
        F.count("*").alias("n_places"),
    )
    # At most one entry a notice, however long the document is.
    whole = best.groupBy(key).agg(F.collect_list(F.struct("license", "share", "held", "first_word", "n_places")).alias("all"))

    def explained(a: Column, b: Column) -> Column:
        return (a["license"] != b["license"]) & (F.size(a["held"]) < F.size(b["held"])) & (F.size(F.array_except(a["held"], b["held"])) == 0)

    kept = F.filter("all", lambda a: ~F.exists("all", lambda b: explained(a, b)))
    return (
        whole.select(key, F.explode(kept).alias("m"))
        .groupBy(key, F.col("m.license").alias("license"))
        .agg(
            F.max("m.share").alias("containment"),
            F.min("m.first_word").alias("first_word"),
            F.max("m.n_places").alias("n_places"),
        )
    )
