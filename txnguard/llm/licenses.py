"""License notices in texts, by an exact set-similarity join with templates.

A text block matches a template when it holds most of the template's words.  All words are ordered by how many texts of the
whole corpus use them.  A block that shares enough words with a template must have one of the template's rarest words
(prefix filter), must be long enough (length filter), and its first shared word in that order must leave enough of the
template to share (positional filter).  Only blocks that pass are compared, so most texts are put aside after one look.

Phrases are templates of which every word counts; where the join finds one, its words must also stand in order.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.staging import read_table

#: Every ASCII character that is neither a letter nor a digit ends a word; letters become lower case.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
PHRASES = {"cc-by": ["cc by"], "gpl": ["general public license"], "reserved": ["all rights reserved"]}
#: Sentences by which common licenses are named or granted.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met",
            "Released under the BSD License"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc0": ["has waived all copyright and related or neighboring rights to this work"],
    "gpl": ["This work is licensed under the GNU General Public License",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
            "Free Software Foundation"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted"],
    "lgpl": ["under the terms of the GNU Lesser General Public License"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}
SPANS = "n_words long, spans array<struct<label: string, phrase: boolean, first_word: long, last_word: long, containment: double>>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of letters, digits and anything beyond ASCII."""
    return (text or "").encode("utf-8").translate(TO_WORDS).split()


@dataclass(frozen=True)
class Template:
    """What to look for: ``rare_first`` has the different words, ``least`` says how many of them a block must share,
    and a block is a run of at most ``span`` words."""

    label: str
    phrase: bool
    words: tuple[bytes, ...]
    rare_first: tuple[bytes, ...]
    least: int
    span: int

    def prefix(self) -> tuple[bytes, ...]:
        """A block without any of these words shares too few."""
        return self.rare_first[:len(self.rare_first) - self.least + 1]


def make_templates(phrases: Mapping[str, Sequence[str]], notices: Mapping[str, Sequence[str]], frequency: Mapping[bytes, int],
                   containment: float = 0.9, stretch: float = 1.25) -> list[Template]:
    """Templates with their words in the order of ``frequency``, the number of texts that use each."""
    out = []
    for texts, phrase in ((phrases, True), (notices, False)):
        for label, text in ((label, text) for label, some in texts.items() for text in some):
            words = tuple(words_of(text))
            rare_first = tuple(sorted(set(words), key=lambda w: (frequency.get(w, 0), w)))
            least = len(rare_first) if phrase else math.ceil(containment * len(rare_first) - 1e-9)
            out.append(Template(label, phrase, words, rare_first, least, len(words) if phrase else int(stretch * len(words))))
    return out


def text_frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How many texts of ``docs`` use each of ``words``."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for frame in frames:
            for text in frame["text"]:
                found.update(words.intersection(words_of(text)))
        yield pd.DataFrame({"word": list(found.keys()), "n": list(found.values())})

    sums = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in sums.collect()}  # no more rows than ``words``


def _places(template: Template, places: list[tuple[int, bytes]]) -> Iterator[tuple[int, int, float]]:
    """The blocks among a text's known words (place, word) that share enough with ``template``: first and last shared word,
    and the share.  Of blocks that overlap, the one that shares most is given, and the shortest of these."""
    order = {word: i for i, word in enumerate(template.rare_first)}
    own = [(place, order[word]) for place, word in places if word in order]
    prefix, all_words = len(template.rare_first) - template.least, len(template.rare_first)
    if len(own) < template.least:
        return
    inside: Counter[int] = Counter()
    start, best = 0, None
    for place, word in own:
        inside[word] += 1
        while own[start][0] <= place - template.span or inside[own[start][1]] > 1:
            inside[own[start][1]] -= 1
            if not inside[own[start][1]]:
                del inside[own[start][1]]
            start += 1
        if best and own[start][0] > best[2]:
            yield best[1], best[2], best[0] / all_words
            best = None
        if len(inside) >= template.least and min(inside) <= prefix:
            found = (len(inside), own[start][0], place)
            if not best or (found[0], found[1] - found[2]) > (best[0], best[1] - best[2]):
                best = found
    if best:
        yield best[1], best[2], best[0] / all_words


def find_templates(text: str | None, templates: Sequence[Template], by_prefix: Mapping[bytes, Sequence[int]],
                   known: frozenset[bytes]) -> tuple[int, list[tuple[str, bool, int, int, float]]]:
    """The number of words in a text, and (label, phrase, first word, last word, containment) for all that it holds."""
    words = words_of(text)
    if by_prefix.keys().isdisjoint(words):
        return len(words), []
    places = [(i, word) for i, word in enumerate(words) if word in known]
    out = []
    for number in sorted({n for _, word in places for n in by_prefix.get(word, ())}):
        template = templates[number]
        if template.phrase:
            ahead = template.words.index(template.rare_first[0])
            out += [(template.label, True, i - ahead, i - ahead + len(template.words) - 1, 1.0) for i, word in places
                    if word == template.rare_first[0] and i >= ahead
                    and tuple(words[i - ahead:i - ahead + len(template.words)]) == template.words]
        else:
            out += [(template.label, False, *found) for found in _places(template, places)]
    return len(words), sorted(out, key=lambda match: match[2:4])


def license_spans(docs: DataFrame, phrases: Mapping[str, Sequence[str]] = PHRASES,
                  notices: Mapping[str, Sequence[str]] = NOTICES, containment: float = 0.9) -> DataFrame:
    """(doc_id, n_words, spans) of every row of ``docs`` (doc_id, text), repeated ones too.

    A span is a place where a phrase stands, or a block of at most a quarter more words than a notice that has
    ``containment`` of the notice's different words: its label, whether it is a phrase, its first and last word (from 0), and the
    share of words found.  A phrase must not repeat a word.  Null and empty texts have no words and no spans.
    """
    vocabulary = {word for texts in (*phrases.values(), *notices.values()) for text in texts for word in words_of(text)}
    templates = make_templates(phrases, notices, text_frequencies(docs, vocabulary), containment)
    by_prefix: dict[bytes, list[int]] = {}
    for i, template in enumerate(templates):
        for word in template.prefix():
            by_prefix.setdefault(word, []).append(i)
    known = frozenset(vocabulary)

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([find_templates(text, templates, by_prefix, known) for text in texts], columns=["n_words", "spans"])

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def _labels(spans: Column) -> Column:
    """The different labels in code point order, joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in the whole ``documents`` table.

    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word (where the first and the last of them
    begins; null without any), base_labels (of phrases), labels (of phrases and notices) and score (the largest share of a
    template's words that a block holds; 0 if none holds enough).
    """
    found = license_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    phrases = F.filter("spans", lambda s: s["phrase"])
    starts = F.transform(phrases, lambda s: s["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), _labels(phrases).alias("base_labels"), _labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["containment"])), F.lit(0.0)).alias("score"))
