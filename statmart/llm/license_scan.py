"""Licences in documents, by a positional index over the rare words of licence notices.

The words of the notices are weighted by how few documents have them. For each document the
rarest ones of a notice that it holds are looked up in the index; the notice is a candidate where
enough of them stand at the same distances as in the notice. It counts if its key phrase
stands at its place as well. All of it is SQL; documents without the rarest word of any key
phrase only have their words split.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.batches import read_table, unused_name

# Phrases that name a licence wherever their words stand together, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, notice and the phrase in it that must be there.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license version"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted"),
    ("mit", "released under the mit license", "mit license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)
# A notice is looked up by this many of its words: of those in the document, the rarest ones.
LOOKED_UP_WORDS = 4
# Share of the looked up words that must stand in place.
LEAST_IN_PLACE = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PLACE = "array<struct<label:string,at:int,share:double>>"


def words_of(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and any characters beyond ASCII; none for NULL."""
    lowered = F.translate(text.cast("string"), _UPPER, _LOWER)
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0)), F.array().cast("array<string>"))


def word_rarity(docs: DataFrame, words: str) -> dict[str, float]:
    """Inverse document frequency of every word of the notices, over all documents.

    ``words`` is an array column. The result has one entry for each word of the notices.
    """
    vocabulary = sorted({word for _, notice, _ in NOTICES for word in notice.split()} | {w for phrase in PHRASES for w in phrase.split()})
    known = F.array(*[F.lit(word) for word in vocabulary])
    n = F.count(F.lit(1)).alias("n")
    counts = docs.select(F.explode(F.array_append(F.array_intersect(words, known), "")).alias("word")).groupBy("word").agg(n).collect()
    found = {row.word: row.n for row in counts}  # the empty word stands for all documents
    return {word: math.log((found.get("", 0) + 1) / (found.get(word, 0) + 1)) for word in vocabulary}


def by_rarity(phrase: str, rarity: dict[str, float]) -> list[str]:
    """The distinct words of a notice or phrase, rarest first."""
    return sorted(set(phrase.split()), key=lambda word: (-rarity[word], word))


def _places(words: Column, word: str | Column) -> Column:
    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.element_at(words, i + 1) == word)


def _starts(words: Column, phrase: str) -> Column:
    """Places where the words of the phrase stand one after the other."""
    first, *others = phrase.split()
    starts = _places(words, first)
    for k, word in enumerate(others, 1):
        starts = F.array_intersect(starts, _moved(_places(words, word), -k))
    return F.when(F.array_contains(words, first), starts).otherwise(F.array().cast("array<int>"))


def _labelled(places: Column, label: str) -> Column:
    return F.transform(places, lambda i: F.struct(F.lit(label).alias("label"), i.alias("at")))


def _moved(places: Column, by: int) -> Column:
    return F.transform(places, lambda i: i + by)


def _given(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is computed once, however often the function uses it."""
    return F.element_at(F.transform(F.array(value), function), 1)


def _notice(words: Column, label: str, notice: str, key: str, rarity: dict[str, float]) -> Column:
    """Label, start and share of looked up words in place for each place of one notice in the text."""
    parts = notice.split()
    index = F.create_map(*[c for word in set(parts) for c in (F.lit(word), F.array(*[F.lit(i) for i, part in enumerate(parts) if part == word]))])
    rarest_first = F.array(*[F.lit(word) for word in by_rarity(notice, rarity)])

    def starts_by(word: Column) -> Column:
        """Where the notice would start, for every place of a word in the text and in the notice."""
        return _given(_places(words, word), lambda places: F.array_distinct(F.flatten(F.transform(F.element_at(index, word), lambda at: F.transform(places, lambda i: i - at)))))

    def judged(starts: Column, held: Column) -> Column:
        in_place = lambda start: F.size(F.filter(starts, lambda other: other == start)) / F.size(held)
        return F.transform(keyed_starts, lambda start: F.struct(F.lit(label).alias("label"), start.alias("at"), in_place(start).alias("share")))

    keyed_starts = _moved(_starts(words, key), -len(notice[: notice.index(key)].split()))
    held = F.slice(F.array_intersect(rarest_first, words), 1, LOOKED_UP_WORDS)
    found = _given(held, lambda held: _given(F.flatten(F.transform(held, starts_by)), lambda starts: judged(starts, held)))
    return F.when(F.size(keyed_starts) > 0, F.filter(found, lambda p: p["share"] >= LEAST_IN_PLACE)).otherwise(F.array().cast(_PLACE))


def scan_licenses(docs: DataFrame, text: str = "text", name: str = "licenses") -> DataFrame:
    """``docs`` with a struct column of what the text says about its licence.

    ``n_words``: words of the text; ``phrases``: label and start (in words) of each naming
    phrase; ``notices``: label, start and share of looked up words in place of each notice. A
    NULL or empty text has no words and no licence. ``name`` must not be a column of ``docs``.
    """
    words, some = unused_name(docs, "__words"), unused_name(docs, "__some")
    split = docs.withColumn(words, words_of(F.col(text)))
    rarity = word_rarity(split, words)
    # Documents without the rarest word of any key or naming phrase need no further look.
    needed = {by_rarity(phrase, rarity)[0] for phrase in [*PHRASES, *(key for _, _, key in NOTICES)]}
    signs = F.array(*[F.lit(word) for word in sorted(needed)])
    marked = split.withColumn(some, F.when(F.arrays_overlap(words, signs), F.col(words)).otherwise(F.array().cast("array<string>")))
    found = F.col(some)
    phrases = F.flatten(F.array(*[_labelled(_starts(found, phrase), label) for phrase, label in PHRASES.items()]))
    looked = F.size(found) > 0
    result = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.coalesce(F.when(looked, phrases), F.array().cast("array<struct<label:string,at:int>>")).alias("phrases"),
        F.coalesce(F.when(looked, F.flatten(F.array(*[_notice(found, *notice, rarity) for notice in NOTICES]))), F.array().cast(_PLACE)).alias("notices"),
    )
    return marked.withColumn(name, result).drop(words, some)


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """The licence labels of every document and where its naming phrases stand.

    The score is the best share of a notice's looked up words in place, and 1 for a naming phrase.
    """
    found = scan_licenses(read_table(spark, location, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")
    places, labels = F.transform("phrases", lambda p: p["at"].cast("long")), F.transform("phrases", lambda p: p["label"])
    joined = lambda values: F.array_join(F.array_sort(F.array_distinct(values)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        joined(labels).alias("base_labels"),
        joined(F.concat(labels, F.transform("notices", lambda p: p["label"]))).alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max(F.transform("notices", lambda p: p["share"])), F.lit(0.0))).alias("score"),
    )
