"""Licence scan: which licence notices a text holds, and where.

An exact set-similarity join between notice templates and blocks of text finds
every block that holds enough of a template's words:

* all template words have one global order, rarest in the corpus first;
* prefix filter: a block that holds a share t of a template's n words holds
  one of its n - ceil(t n) + 1 rarest;
* length filter: the block has at least ceil(t n) template words at all;
* positional filter: what follows the first shared word, in the template and
  in the block, leaves room for enough shared words.

Blocks overlap by half, so no notice is cut in two. Short phrases are
templates that must be held whole; their places are then read off word by
word. Everything runs in built-in functions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdsense.llm.shared import texts_of

WORD_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Template(NamedTuple):
    label: str
    text: str
    share: float = 0.8  # of the template's distinct words that a block must hold


# Licence names: their words must stand together.
PHRASES = (
    Template("gpl", "gnu general public license", 1.0),
    Template("apache", "apache license", 1.0),
    Template("cc-by", "cc by", 1.0),
    Template("mit", "mit license", 1.0),
)
# Sentences by which the licences themselves ask to be cited, or their first clause.
NOTICES = (
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    Template("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)


def _split(text: str) -> list[str]:
    return [w for w in re.split(WORD_BREAK, text.lower()) if w]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, WORD_BREAK), "")


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values))


def _listed(name: str) -> Column:
    return F.coalesce(F.concat_ws(",", F.array_sort(name)), F.lit("")).alias(name)


def word_order(texts: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """The vocabulary by number of documents that hold a word, rarest first."""
    spellings = sorted({s for w in vocabulary for s in (w, w.capitalize(), w.upper())})
    found = texts.select(F.explode(F.array_intersect(_words(F.col("text")), _strings(spellings))).alias("word"))
    counts = dict(found.groupBy(F.lower("word")).count().collect())  # at most one row per template word
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def find_license_blocks(
    docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every block of a text that holds enough of a template: doc_id, start
    (its first word, from 0), block (its words), template (number), label,
    phrase (whether the template must be held whole), share (of the template's
    distinct words that it holds) and places (for phrases, where they stand in
    the block's first half; the next block has the rest).

    A-Z count as a-z; words are runs of ASCII letters and digits and any other
    characters beyond ASCII. Rows without an id or without words have none.
    """
    texts = texts_of(docs, id_col, text_col)
    templates = [(i, t, _split(t.text)) for i, t in enumerate([*phrases, *notices])]
    order = word_order(texts, sorted({w for _, _, words in templates for w in words}))
    prefixes, longest = [], max(len(words) for _, _, words in templates)
    for i, template, words in templates:
        ranked = sorted(set(words), key=order.index)
        need = math.ceil(template.share * len(ranked) - 1e-9)
        for at, word in enumerate(ranked[: len(ranked) - need + 1]):
            prefixes.append((word, i, template.label, template.share == 1.0, words, ranked, need, len(ranked) - at))
    prefix = docs.sparkSession.createDataFrame(
        prefixes, "word string, template int, label string, phrase boolean, words array<string>, ranked array<string>, need int, follow int"
    )
    rare = sorted({p[0] for p in prefixes})

    # A document goes on only if it holds a prefix word; (?i) folds A-Z alone.
    holds = F.col("text").rlike("(?i)(?:^|" + WORD_BREAK[:-1] + ")(?:" + "|".join(rare) + ")(?:$|" + WORD_BREAK[:-1] + ")")
    words = _words(F.translate("text", UPPER, LOWER))
    blocks = (
        texts.where(F.col("doc_id").isNotNull() & holds).select("doc_id", words.alias("all_words")).where(F.size("all_words") > 0)
        .select("doc_id", "all_words", F.explode(F.sequence(F.lit(0), F.size("all_words") - 1, F.lit(longest))).alias("start"))
        .select("doc_id", "start", F.slice("all_words", F.col("start") + 1, 2 * longest).alias("block"))
        .withColumn("known", F.array_intersect(_strings(order), "block"))  # in the global order
    )
    matches = (
        blocks.withColumn("word", F.explode(F.array_intersect("known", _strings(rare)))).join(prefix, "word")
        .where(F.size("known") >= F.col("need"))
        .where(F.least("follow", F.size("known") - F.array_position("known", F.col("word")).cast("int") + 1) + F.size("ranked") - F.col("follow") >= F.col("need"))
        .withColumn("shared", F.size(F.array_intersect("ranked", "known")))
        .where("shared >= need")
    )
    places = F.expr(f"""filter(sequence(0, least({longest}, size(block)) - 1),
        i -> slice(block, i + 1, size(words)) = words)""")
    once = Window.partitionBy("doc_id", "start", "template").orderBy("word")
    return (
        matches.withColumn("nth", F.row_number().over(once)).where("nth = 1")
        .withColumn("places", F.when(F.col("phrase"), places))
        .where(~F.col("phrase") | (F.size("places") > 0))
        .select("doc_id", "start", "block", "template", "label", "phrase", (F.col("shared") / F.size("ranked")).alias("share"), "places")
    )


def scan_licenses(
    docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document: doc_id, n_words, n_base (places where a phrase
    stands), first_word and last_word (smallest and largest start of one,
    counted from 0, or null), base_labels (of phrases), labels (of notices
    too), and score, the largest share of a template that a block holds.

    Null and empty texts have no words and score 0. Rows sharing an id are
    reported each, with what any of them holds; a row without an id reports
    its words only.
    """
    texts, hits = texts_of(docs, id_col, text_col), find_license_blocks(docs, phrases, notices, id_col, text_col)
    base = F.when(F.col("phrase"), F.col("label"))
    found = hits.groupBy("doc_id").agg(
        F.sum(F.when(F.col("phrase"), F.size("places"))).alias("n_base"),
        F.min(F.col("start") + F.array_min("places")).alias("first_word"), F.max(F.col("start") + F.array_max("places")).alias("last_word"),
        F.collect_set(base).alias("base_labels"), F.collect_set("label").alias("labels"),
        F.max("share").alias("score"),
    )
    return texts.select("doc_id", F.coalesce(F.size(_words(F.coalesce("text", F.lit("")))), F.lit(0)).cast("long").alias("n_words")).join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"), _listed("base_labels"), _listed("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
