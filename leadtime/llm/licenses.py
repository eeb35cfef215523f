"""Licence scans: names of licences, and licence notices found by their rarest words.

Every notice is indexed by the places of its words. Of a notice's words, those
that the fewest texts of the corpus use say most. A text that has them is
looked up in the index: each of its rare words, less the word's place in the
notice, says where the notice would begin. Where enough words agree, and the
notice's key phrases stand in the text, the text carries that licence.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.llm.common import once, stored

# Runs of ASCII letters and digits and of everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence by themselves, and their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# (label, notice, key phrases that must stand in a text): wording that the licences ask to be copied, or its usual short form.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction, including without limitation the rights to "
            "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
     ("permission is hereby granted free of charge", "without restriction")),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met",
     ("source and binary forms", "are permitted provided that")),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies",
     ("permission to use copy modify", "with or without fee")),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
     ("except in compliance with the license",)),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
            "Free Software Foundation",
     ("gnu general public license", "free software foundation")),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
             "by the Free Software Foundation",
     ("gnu lesser general public license", "free software foundation")),
    ("agpl", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
             "by the Free Software Foundation",
     ("gnu affero general public license", "free software foundation")),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     ("mozilla public license",)),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software",
     ("provided as is", "in no event will the authors be held liable")),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     ("free and unencumbered software",)),
    ("cc", "This work is licensed under a Creative Commons Attribution International License",
     ("licensed under a creative commons",)),
    ("cc", "Licensed under CC BY", ("licensed under cc by",)),
)

RARE_WORDS = 6  # of each notice
ENOUGH = 0.8  # share of them that must agree on a place
SLACK = 8  # words by which a place may drift, as names and dates are put in


def words_of(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def phrase_places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand one after the other, from 0."""
    parts = phrase.split()

    def here(i: Column) -> Column:
        found = F.get(words, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & (F.get(words, i + k) == part)
        return found

    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)
    return F.when(F.forall(F.array(*map(F.lit, parts)), lambda p: F.array_contains(words, p)), places).otherwise(
        F.array().cast("array<int>"))


def notice_index(docs: DataFrame, notices=NOTICES) -> list[dict[str, list[int]]]:
    """For each notice, the places of its ``RARE_WORDS`` words that the fewest texts of ``docs`` use."""
    places: list[dict[str, list[int]]] = []
    for _, notice, _ in notices:
        postings: dict[str, list[int]] = {}
        for i, word in enumerate(re.findall(WORD, notice.lower())):
            postings.setdefault(word, []).append(i)
        places.append(postings)
    every = F.lit(sorted(set().union(*places)))
    used = docs.select(F.explode(F.array_intersect(every, words_of(F.col("text").cast("string")))).alias("word"))
    n_texts = dict(used.groupBy("word").count().collect())  # at most one row for each word of the notices
    return [{w: p[w] for w in sorted(p, key=lambda w: (n_texts.get(w, 0), w))[:RARE_WORDS]} for p in places]


def _looked_up(words: Column, index: list[dict[str, list[int]]], notices) -> Column:
    """Notices whose rare words and key phrases the text has, and the places of those words."""
    rare = F.array_intersect(F.lit(sorted(set().union(*index))), words)
    spaced = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))

    def of_text(rare: Column) -> Column:
        fitting = F.array_compact(F.array(*(
            F.when((F.size(F.array_intersect(F.lit(list(postings)), rare)) >= _needed(postings))
                   & _all(spaced.contains(f" {phrase} ") for phrase in phrases), F.lit(k))
            for k, (postings, (_, _, phrases)) in enumerate(zip(index, notices, strict=True)))))
        return once(fitting, lambda found: F.struct(found.alias("notices"), F.when(F.size(found) > 0, F.filter(
            F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
            lambda hit: F.array_contains(rare, hit["word"]))).alias("hits")))

    return once(rare, of_text)


def _needed(postings: dict[str, list[int]]) -> int:
    return math.ceil(ENOUGH * len(postings))


def _all(conditions) -> Column:
    found = F.lit(True)
    for condition in conditions:
        found = found & condition
    return found


def _aligned(read: DataFrame, index: list[dict[str, list[int]]], notices) -> DataFrame:
    """(row, label, share): notices whose rare words stand in the text as in the notice, and the share that does."""
    rows = [(k, word, place, _needed(postings), len(postings))
            for k, postings in enumerate(index) for word, places in postings.items() for place in places]
    postings = read.sparkSession.createDataFrame(rows, "notice int, word string, place int, needed int, n_rare int")
    hits = read.select("row", F.explode("notices").alias("notice"), "hits").select("row", "notice", F.inline("hits"))
    cell = F.floor((F.col("at") - F.col("place")) / SLACK)
    begins = hits.join(postings, ["notice", "word"]).withColumn("cell", F.explode(F.array(cell, cell + 1)))
    agreed = begins.groupBy("row", "notice", "cell", "needed", "n_rare").agg(F.count_distinct("word").alias("n")).where("n >= needed")
    labels = F.lit([label for label, _, _ in notices])
    return agreed.groupBy("row", F.get(labels, "notice").alias("label")).agg(F.max(F.col("n") / F.col("n_rare")).alias("share"))


def license_scan(docs: DataFrame, names: dict[str, str] = NAMES, notices=NOTICES) -> DataFrame:
    """(doc_id, n_words, places, named, noticed, score) of every row's whole text.

    ``places`` are all places where a licence's name stands, in words from 0;
    ``named`` and ``noticed`` are the labels of the names and notices found,
    sorted. ``score`` is 1 for a text that names a licence, else the share of
    the best notice's rare words that stand in order, and 0 without a notice.
    Null texts count as empty; repeated rows each return; other columns are
    ignored; no rows give none.
    """
    index = notice_index(docs, notices)

    def of_words(words: Column) -> Column:
        found = [(label, phrase_places(words, phrase)) for phrase, label in names.items()]
        places = F.sort_array(F.concat(*(at for _, at in found)))
        named = F.array_compact(F.array(*(F.when(F.size(at) > 0, F.lit(label)) for label, at in found)))
        return F.struct(F.size(words).cast("long").alias("n_words"), places.alias("places"),
                        F.array_sort(F.array_distinct(named)).alias("named"), _looked_up(words, index, notices).alias("found"))

    read = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       once(words_of(F.col("text").cast("string")), of_words).alias("scan"))
    read = stored(read.select("row", "doc_id", "scan.n_words", "scan.places", "scan.named", "scan.found.*"), "license-words")
    noticed = _aligned(read, index, notices).groupBy("row").agg(
        F.array_sort(F.collect_set("label")).alias("noticed"), F.max("share").alias("share"))
    none = F.array().cast("array<string>")
    return read.join(noticed, "row", "left").select(
        "doc_id", "n_words", "places", "named", F.coalesce("noticed", none).alias("noticed"),
        F.when(F.size("named") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
