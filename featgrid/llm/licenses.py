"""Find licence notices and full licence texts by the word pairs they share with known ones."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featgrid.llm.text import read_table, row_tag, words

#: Usual notices of public licences, by SPDX identifier.
NOTICES = (
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("ISC", "Licensed under the ISC License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "terms of the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
#: SPDX identifiers that source files name in a line of their own.
SPDX_NAMES = (
    "0BSD", "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0",
    "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-NC-ND-4.0", "CC-BY-NC-SA-4.0", "CC-BY-ND-4.0", "CC-BY-SA-4.0", "CC0-1.0",
    "EPL-2.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense", "Zlib",
)
LEAST_DICE = 0.8
#: What goes with each pair of a text, and with each pair that it shares with a template.
TEXT = ("tag", "key", "rows")
MATCH = (*TEXT, "template", "license", "size")


def full_texts() -> list[tuple[str, str]]:
    """The full licence texts that come with this package, by SPDX identifier."""
    found = sorted(files("featgrid.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name)
    return [(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in found if file.name.endswith(".txt")]


def plain_words(text: Column) -> Column:
    """The words of a text in lower case without punctuation."""
    return words(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def neighbours(found: str, pair) -> Column:
    """``pair`` of each two neighbours in an array column."""
    many = F.greatest(F.size(found) - 1, F.lit(0))
    return F.zip_with(F.slice(found, 1, many), F.slice(found, 2, many), pair)


def template_pairs(spark: SparkSession, notices) -> DataFrame:
    """Each word pair of each template once: template, license, size (pairs in the template), pair (its hash), chars and times."""
    rows = [(i, license, notice) for i, (license, notice) in enumerate(notices)]
    known = spark.createDataFrame(rows, "template int, license string, notice string").withColumn("words", plain_words(F.col("notice")))
    pairs = neighbours("words", lambda a, b: F.struct(F.xxhash64(a, b).alias("pair"), (F.length(a) + F.length(b)).alias("chars")))
    known = known.select("template", "license", pairs.alias("pairs")).select("template", "license", F.size("pairs").alias("size"), F.inline("pairs"))
    return known.groupBy("template", "license", "size", "pair", "chars").agg(F.count("*").cast("int").alias("times"))


def telling_pairs(known: list, least: float) -> list[int]:
    """Pairs of which every match has at least one: the longest of each template, which other texts seldom have.

    A match shares at least ``least / (2 - least)`` of a template's pairs, so it cannot do without more than the rest.
    """
    chosen: set[int] = set()
    left = {row["template"]: row["size"] * (1 - least / (2 - least)) for row in known}
    for row in sorted(known, key=lambda row: (-row["chars"], row["pair"])):
        if left[row["template"]] > -1e-6:
            left[row["template"]] -= row["times"]
            chosen.add(row["pair"])
    return sorted(chosen)


def placed_pairs(text: Column) -> Column:
    """The words of a text in order, each with the line (``own``) and the paragraph (``whole``) that it lies in and their sizes in pairs."""
    lines = F.transform(F.split(text, r"\n\s*\n"), lambda part: F.transform(F.split(part, "\n"), plain_words))
    sized = F.transform(lines, lambda part: F.struct(part.alias("lines"), (F.size(F.flatten(part)) - 1).alias("pairs")))

    def placed(part: Column, at: Column) -> Column:
        def line_words(line: Column, turn: Column) -> Column:
            own = F.struct(at.alias("part"), turn.alias("line"), (F.size(line) - 1).alias("pairs"))
            whole = F.struct(at.alias("part"), F.lit(-1).alias("line"), part["pairs"].alias("pairs"))
            return F.transform(line, lambda word: F.struct(word.alias("word"), own.alias("own"), whole.alias("whole")))

        return F.flatten(F.transform(part["lines"], line_words))

    return F.flatten(F.transform(sized, placed))


def matching_parts(hits: DataFrame, least: float) -> DataFrame:
    """Lines and paragraphs that match a template as a whole, also where words were added or left out."""
    spans = hits.select(*MATCH, "pair", "times", "at", F.explode(F.array_compact(F.array("own", "whole"))).alias("span"))
    spans = spans.where(2 * F.least("span.pairs", "size") >= least * (F.col("span.pairs") + F.col("size")))
    counted = spans.groupBy(*MATCH, "span", "pair", "times").agg(F.count("*").alias("there"), F.min("at").alias("first"), F.max("at").alias("last"))
    shared = counted.groupBy(*MATCH, "span").agg(F.sum(F.least("there", "times")).alias("shared"), F.min("first").alias("first"), F.max("last").alias("last"))
    return shared.select(*TEXT, "license", "shared", (2 * F.col("shared") / (F.col("span.pairs") + F.col("size"))).alias("dice"), "first", "last")


def matching_windows(hits: DataFrame) -> DataFrame:
    """How much each stretch of a template's own length shares with it, wherever that changes.

    A pair counts for the stretches that start at it or up to the template's length before
    it, but after the same pair was there as often as the template has it.
    """
    places = hits.groupBy(*MATCH, "pair", "times").agg(F.array_sort(F.collect_list("at")).alias("places"))

    def steps(at: Column, turn: Column) -> Column:
        full = F.when(turn >= F.col("times"), F.get("places", turn - F.col("times")) + 1)
        start = F.greatest(at - F.col("size") + 1, full)
        return F.array(F.struct(start.alias("first"), F.lit(1).alias("step")), F.struct((at + 1).alias("first"), F.lit(-1).alias("step")))

    changes = places.select(*MATCH, F.inline(F.flatten(F.transform("places", steps))))
    changes = changes.groupBy(*MATCH, "first").agg(F.sum("step").alias("step"))
    so_far = Window.partitionBy("tag", "template").orderBy("first").rowsBetween(Window.unboundedPreceding, 0)
    shared = changes.withColumn("shared", F.sum("step").over(so_far))
    return shared.select(*TEXT, "license", "shared", (F.col("shared") / F.col("size")).alias("dice"), "first", (F.col("first") + F.col("size") - 1).alias("last"))


def apart(matches: Column) -> Column:
    """The matches that share most, without those that lie over a better one."""

    def over(one: Column, other: Column) -> Column:
        return (one["first"] + one["last"]).between(2 * other["first"], 2 * other["last"])

    def add(kept: Column, match: Column) -> Column:
        return F.when(F.exists(kept, lambda one: over(one, match) | over(match, one)), kept).otherwise(F.concat(kept, F.array(match)))

    return F.aggregate(F.reverse(F.array_sort(matches)), F.slice(matches, 1, 0), add)


def find_licenses(docs: DataFrame, notices=None, least: float = LEAST_DICE, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row for each licence that a document names: key, license, dice (the best match) and n_notices.

    Each notice and each full text is compared with every stretch of as many word pairs,
    and with whole lines and paragraphs; a Dice coefficient of ``least`` is a match. Of
    matches in the same place the one that shares most pairs counts. Null and empty texts
    have no licences, equal rows count once each, and other columns are ignored.
    """
    spark = docs.sparkSession
    identifiers = [(name, f"SPDX-License-Identifier: {name}") for name in SPDX_NAMES]
    known = template_pairs(spark, [*NOTICES, *identifiers, *full_texts()] if notices is None else notices)
    telling = ", ".join(f"{pair}L" for pair in telling_pairs(known.collect(), least))
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("words", plain_words(F.col("text")))
    texts = texts.select("key", "text", neighbours("words", lambda a, b: F.xxhash64(a, b)).alias("pairs"))
    # Exploded lists rather than filters, which Spark would move below the steps before them and so repeat those.
    possible = F.explode(F.when(F.expr(f"exists(pairs, pair -> pair IN ({telling}))"), F.array("text"))).alias("text")
    texts = texts.select("key", possible).withColumn("tag", row_tag(F.col("key"), F.xxhash64("text")))
    texts = texts.groupBy("tag").agg(F.first("key").alias("key"), F.first("text").alias("text"), F.count("*").alias("rows"))

    def pair(a: Column, b: Column) -> Column:
        inside = [F.when(a[name] == b[name], a[name]).alias(name) for name in ("own", "whole")]
        return F.struct(F.xxhash64(a["word"], b["word"]).alias("pair"), *inside)

    placed = texts.select(*TEXT, placed_pairs(F.col("text")).alias("words")).select(*TEXT, F.posexplode(neighbours("words", pair)).alias("at", "found"))
    hits = placed.select(*TEXT, "at", "found.*").join(F.broadcast(known.drop("chars")), "pair")
    matches = matching_parts(hits, least).unionByName(matching_windows(hits)).where(F.col("dice") >= least)
    listed = matches.groupBy(*TEXT).agg(F.collect_list(F.struct("shared", "dice", "license", "first", "last")).alias("matches"))
    best = listed.select(*TEXT, F.inline(apart(F.col("matches")))).groupBy(*TEXT, "license").agg(F.max("dice").alias("dice"), F.count("*").alias("n_notices"))
    return best.select(F.col("key").alias(key), "license", "dice", (F.col("n_notices") * F.col("rows")).alias("n_notices"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents name."""
    return find_licenses(read_table(spark, folder, "documents"))
