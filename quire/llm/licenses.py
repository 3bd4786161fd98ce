"""Licence notices in texts, found by diagonal voting and by their names.

Every run of a few words of every text is joined, by its hash, to the places where a
known notice has the same words. Each match votes for a diagonal: the word of
the text at which the notice would begin. A notice quoted whole puts all its votes on
one diagonal, and left out or added words move the rest to a neighbouring one, so
neighbours are merged. A span is confirmed if it holds enough of the notice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.sources.tables import table

GRAM = 3  # words that are matched together
DRIFT = 2  # words by which neighbouring diagonals of one notice lie apart
MIN_SHARE = 0.75  # of a notice's word runs that a span must hold

# Names of licences, in lower case, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Usual licence notices, by label.
NOTICES = [
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("proprietary", "All rights reserved. No part of this publication may be reproduced"),
]


def plain_words(text: Column) -> Column:
    """The words of a text, in lower case, with one space between them: runs of letters, digits and non-ASCII characters."""
    # Lower-casing may change letters outside ASCII too, but never where a word begins or ends.
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def word_grams(words: Column) -> Column:
    """All runs of :data:`GRAM` neighbouring words of an array, as structs; the last ones end in nulls."""
    return F.arrays_zip(*(F.slice(words, at + 1, F.greatest(F.size(words), F.lit(1))).alias(f"w{at}") for at in range(GRAM)))


def notice_grams(spark: SparkSession, notices: Sequence[tuple[str, str]]) -> DataFrame:
    """The word runs of the notices: ``hash``, ``gram``, ``notice`` number, ``label``, ``place`` and ``n_grams`` of the notice."""
    rows = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, label string, text string")
    words = rows.select("notice", "label", F.split(plain_words(F.col("text")), " ").alias("words"))
    words = words.select("notice", "label", (F.size("words") - GRAM + 1).alias("n_grams"), F.posexplode(word_grams(F.col("words"))).alias("place", "g"))
    return words.where("place < n_grams").select(_hash("g").alias("hash"), _gram("g").alias("gram"), "notice", "label", "place", "n_grams")


def _hash(gram: str) -> Column:
    return F.xxhash64(*(F.col(f"{gram}.w{at}") for at in range(GRAM)))


def _gram(gram: str) -> Column:
    return F.concat_ws(" ", *(F.col(f"{gram}.w{at}") for at in range(GRAM)))


def named_licenses(plain: Column, phrases: Mapping[str, str]) -> list[Column]:
    """Where plain words name a licence: ``n_base`` places, the ``first_word`` and ``last_word`` of them, ``base_labels``."""
    padded = F.concat(F.lit(" "), plain, F.lit(" "))
    any_phrase = f" (?:{'|'.join(phrases)})(?= )"
    labels = F.array_compact(F.array(*(F.when(F.contains(padded, F.lit(f" {p} ")), F.lit(label)) for p, label in phrases.items())))
    named = F.size(labels) > 0

    def words_before(pattern: str) -> Column:
        before = F.regexp_extract(padded, f"(?s)^({pattern}){any_phrase}", 1)
        return F.when(named, (F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit("")))).cast("bigint"))

    return [
        F.when(named, F.regexp_count(padded, F.lit(any_phrase))).otherwise(0).cast("bigint").alias("n_base"),
        words_before(".*?").alias("first_word"),
        words_before(".*").alias("last_word"),
        F.array_distinct(labels).alias("base_labels"),
    ]


def scan_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    notices: Sequence[tuple[str, str]] = tuple(NOTICES),
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """For every row: ``key``, ``n_words``, the licences it names, and the ``spans`` that quote a notice.

    Names are the given ``phrases``: ``n_base`` counts their places, ``first_word`` and
    ``last_word`` are the smallest and largest word number at which one starts, null
    without any, and ``base_labels`` is the array of their labels. ``spans`` holds, for each quoted notice,
    its ``label``, its first and last word (``start``, ``end``), and the ``share`` of the
    notice found there. Null, empty and wordless texts have no names and no spans. Rows
    are judged one by one: repeated rows are all returned, an empty table gives an
    empty one, and other columns don't matter. Notices, which are broadcast, have three words at least.
    """
    facts = ["_row", key, "n_words", "n_base", "first_word", "last_word", "base_labels"]
    plain = docs.select(F.monotonically_increasing_id().alias("_row"), key, plain_words(F.col(text)).alias("plain"))
    split = plain.select("_row", key, *named_licenses(F.col("plain"), phrases), F.array_remove(F.split("plain", " "), "").alias("words"))
    grams = split.withColumn("n_words", F.size("words").cast("bigint")).select(*facts, F.posexplode_outer(word_grams(F.col("words"))).alias("at", "g"))
    known = F.broadcast(notice_grams(docs.sparkSession, notices))
    met = grams.withColumn("_hash", _hash("g")).join(known, F.col("_hash") == F.col("hash"), "left")
    same = _gram("g") == F.col("gram")
    # The first word stays in any case, so that every row has a result.
    votes = met.where(same | F.coalesce(F.col("at") == 0, F.lit(True))).select(
        *facts, *(F.when(same, F.col(c)).alias(c) for c in ("notice", "label", "n_grams", "at")), F.when(same, F.col("at") - F.col("place")).alias("diagonal")
    )
    diagonals = votes.groupBy(*facts, "notice", "label", "n_grams", "diagonal").agg(
        F.count("at").alias("votes"), F.min("at").alias("start"), (F.max("at") + GRAM - 1).alias("end")
    )
    along = Window.partitionBy("_row", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal", 1).over(along) > DRIFT
    merged = diagonals.withColumn("apart", apart.cast("int")).withColumn("quote", F.coalesce(F.sum("apart").over(along), F.lit(0)))
    spans = merged.groupBy(*facts, "notice", "label", "n_grams", "quote").agg(
        F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("end").alias("end")
    )
    share = F.when(F.col("votes") > 0, F.least(F.lit(1.0), F.col("votes") / F.col("n_grams")))
    span = F.struct("label", "start", "end", share.alias("share"))
    found = spans.groupBy(*facts).agg(F.sort_array(F.collect_list(F.when(share >= MIN_SHARE, span))).alias("spans"))
    return found.drop("_row")


def with_labels(found: DataFrame) -> DataFrame:
    """``found`` with the labels of names and spans as sorted text, and as ``score`` the largest share of a notice."""
    every = F.array_union("base_labels", F.transform("spans", lambda s: s["label"]))
    return found.select(
        *(c for c in found.columns if c not in ("base_labels", "spans")),
        F.array_join(F.sort_array("base_labels"), ",").alias("base_labels"),
        F.array_join(F.sort_array(every), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return with_labels(scan_licenses(table(spark, tables_dir, "documents")))
