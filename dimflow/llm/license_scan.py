"""Find blocks of text that hold most of the words of a licence notice.

An exact set-similarity join between blocks of text and notices. All words of the
notices are put in one order, rarest in the corpus first. A block that shares
enough words with a notice must share one of the first few in that order, so only
equal words among these join, and the number of words left behind the first shared
one rules out most of what joins. What remains is counted in full.

Everything is made of DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: What licences ask to be put into a work, and their labels.
NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What stands between words: all of ASCII but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def spaced(text: Column) -> Column:
    """The words of a text in lower case (A-Z only), a space before and after each; one space if there are none."""
    bare = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), BETWEEN, " ")
    return F.regexp_replace(F.concat(F.lit(" "), F.translate(bare, UPPER, LOWER), F.lit(" ")), " +", " ")


def word_count(spaced_text: Column) -> Column:
    """How many words a text of :func:`spaced` has, also where its last space is cut off."""
    return (F.length(spaced_text) - F.length(F.replace(spaced_text, F.lit(" ")))).cast("bigint")


def with_phrases(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Add ``n_words``, and of all places where a phrase stands ``n_places``, ``first_word``, ``last_word`` and ``phrase_labels``.

    Places are counted in words from 0 and may overlap. A null text has no words.
    """
    words = spaced(F.col(f"`{text}`"))
    # Cut before the space that begins a phrase; the dot makes a phrase at the start count like any other.
    pieces = F.split(F.concat(F.lit("."), F.col("__spaced")), "(?=" + "|".join(f" {p} " for p in phrases) + ")")
    found = docs.withColumn("__spaced", words).withColumn("__pieces", pieces).withColumn("n_words", word_count(F.col("__spaced")) - 1)
    labels = F.filter(F.array(*(F.when(F.contains("__spaced", F.lit(f" {p} ")), F.lit(label)) for p, label in phrases.items())), lambda x: x.isNotNull())
    some = F.size("__pieces") > 1
    return found.withColumns({
        "n_places": (F.size("__pieces") - 1).cast("bigint"),
        "first_word": F.when(some, word_count(F.element_at("__pieces", 1))),
        "last_word": F.when(some, F.col("n_words") + 1 - word_count(F.element_at("__pieces", -1))),
        "phrase_labels": F.array_sort(F.array_distinct(labels)),
    }).drop("__spaced", "__pieces")


def plain_words(text: str) -> list[str]:
    """The different words of a notice, as :func:`spaced` has them."""
    kept = "".join(c if c.isascii() and c.isalnum() or ord(c) > 127 else " " for c in text)
    return list(dict.fromkeys(kept.translate(str.maketrans(UPPER, LOWER)).split()))


def similar_blocks(docs: DataFrame, notices: dict[str, str] = NOTICES, share: float = 0.8, block: int = 96, text: str = "text") -> DataFrame:
    """Every block of text that holds at least ``share`` of a notice's different words.

    Blocks are ``block`` words long and begin every half block, so a notice of up
    to half a block stands whole in one. Returns the other columns of ``docs``
    with the block's ``first_word``, the notice's ``label`` and the ``score``, the
    share found; columns of these names are replaced. A null text has no blocks,
    and repeated rows each give theirs.
    """
    sets = {label: plain_words(notice) for label, notice in notices.items()}
    every = F.array(*(F.lit(w) for w in sorted(set().union(*sets.values()))))
    words = F.split(spaced(F.col(f"`{text}`")), " ")
    # One row per word of the notices, whatever the documents.
    seen = docs.select(F.explode(F.array_intersect(words, every)).alias("word")).groupBy("word").count().collect()
    often = {r["word"]: r["count"] for r in seen}
    order = sorted(set().union(*sets.values()), key=lambda w: (often.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order)}
    index = []
    for label, own in sets.items():
        own, need = sorted(own, key=rank.get), math.ceil(share * len(own) - 1e-9)
        index += [(w, label, own, need, len(own) - at) for at, w in enumerate(own[: len(own) - need + 1])]
    prefixes = docs.sparkSession.createDataFrame(index, "word string, label string, notice array<string>, need int, notice_left int")

    ordered, rare = F.array(*map(F.lit, order)), F.array(*map(F.lit, sorted({row[0] for row in index})))
    kept = [c for c in docs.columns if c.lower() not in (text.lower(), "first_word", "label", "score")]
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), words.alias("words")).where(F.arrays_overlap("words", rare))
    half = block // 2
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - 2 - half), F.lit(half))
    # The split leaves an empty string before the first word.
    blocks = own.select("row", "words", F.explode(starts).alias("first_word")).select("row", "first_word", F.array_intersect(ordered, F.slice("words", F.col("first_word") + 2, F.lit(block))).alias("block"))
    each = blocks.select("row", "first_word", "block", F.posexplode("block").alias("at", "word"))
    # The notices came with the call, so their index is small.
    joined = each.join(F.broadcast(prefixes), "word").where(F.least("notice_left", F.size("block") - F.col("at")) >= F.col("need"))
    common = joined.withColumn("common", F.array_intersect("notice", "block"))
    # A block and a notice may meet at several words; the first one counts.
    whole = common.where((F.col("common")[0] == F.col("word")) & (F.size("common") >= F.col("need")))
    return whole.select("row.*", F.col("first_word").cast("bigint").alias("first_word"), "label", (F.size("common") / F.size("notice")).alias("score"))
