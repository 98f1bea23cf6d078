"""License scans with a generalised suffix automaton.

The words of all license templates form one automaton. A text streams through
it once; at each word the automaton knows the longest run ending there that
stands in some template (the matching statistics). Long runs are chained in
template order into covered spans, and a template with enough of its words
covered gives its label. Short fixed phrases are read off the same pass.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm import arrays
from polarity.session import read_table

#: Phrases whose every place is reported, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Usual notices of common licenses, with the label of each.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0."),
    ("cc-by-4.0", "Licensed under CC BY 4.0."),
]

#: Shortest run of template words that counts, most text words between two runs of a chain, and the share of a
#: template's words that must be covered.
RUN_WORDS, GAP_WORDS, COVERED = 3, 12, 0.8

# Word characters are digits, letters and everything outside ASCII.
_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))

FOUND = ("n_words long, phrases array<struct<label:string,first:long,last:long>>, "
         "spans array<struct<label:string,first:long,last:long,coverage:double>>")


def words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words of a text; null has none."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_WORD_BYTES).split()


class Automaton:
    """Suffix automaton of several word sequences.

    ``next``, ``link`` and ``length`` are the usual tables. ``ends`` lists for
    each state the templates and positions where its longest string ends, and
    ``phrases`` the phrases that are a suffix of it.
    """

    def __init__(self, templates: list[list[bytes]], phrases: dict[str, str]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [set()]
        self.templates = templates
        marks = []
        for k, sequence in enumerate([*templates, *(words(p) for p in phrases)]):
            state = 0
            for at, word in enumerate(sequence):
                state = self._extend(state, word)
                if k < len(templates):
                    self.ends[state].add((k, at))
            marks.append((state, len(sequence)))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        own: dict[int, list[tuple[int, str]]] = {}
        for (state, size), label in zip(marks[len(templates):], phrases.values(), strict=True):
            own.setdefault(state, []).append((size, label))
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.link]
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.phrases[state] = own.get(state, []) + self.phrases[self.link[state]]

    def _state(self, length: int, like: int | None = None) -> int:
        self.next.append({} if like is None else dict(self.next[like]))
        self.link.append(-1 if like is None else self.link[like])
        self.length.append(length)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the longest string of ``state`` plus ``word``, which is in the automaton."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, like=target)
        self.link[target] = copy
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.next[state]:
            return self._split(state, word)
        new = self._state(self.length[state] + 1)
        while state != -1 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        self.link[new] = 0 if state == -1 else self._split(state, word)
        return new


@cache
def _automaton() -> Automaton:
    return Automaton([words(text) for _, text in TEMPLATES], PHRASES)


def scan(text: str | None) -> tuple[int, list[tuple[str, int, int]], list[tuple[str, int, int, float]]]:
    """Number of words; every phrase's places; covered template spans. Word positions, both ends included."""
    auto, tokens = _automaton(), words(text)
    step, link, length, root = auto.next, auto.link, auto.length, auto.next[0]
    phrases: list[tuple[str, int, int]] = []
    runs: list[tuple[int, int, int]] = []  # last word, words, state
    state = size = 0
    for at, word in enumerate(tokens):
        if not state and word not in root:
            continue
        if size >= RUN_WORDS and word not in step[state]:
            runs.append((at - 1, size, state))
        while state and word not in step[state]:
            state = link[state]
            size = length[state]
        state = step[state].get(word, 0)
        size = size + 1 if state else 0
        for least, label in auto.phrases[state]:
            if least <= size:
                phrases.append((label, at - least + 1, at))
    if size >= RUN_WORDS:
        runs.append((len(tokens) - 1, size, state))
    return len(tokens), phrases, _chains(auto, runs)


def _chains(auto: Automaton, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
    """Join runs that follow each other in the text and in one template, so that they cover as much of it as they can.

    Every run continues the best chain that ends before it in both, or starts
    one. A stray match late in a template so never keeps a notice after it from
    being found. Of chains that overlap in the text, the one that covers most stays.
    """
    links: dict[int, list[tuple[int, int, int, int]]] = {}  # template: words covered, first word, last word, last template word
    recent: dict[int, int] = {}  # template: first link that a later run can still reach
    for last, size, state in runs:
        for template, end in sorted(auto.ends[state]):
            first, begin = last - size + 1, end - size + 1
            known, start = links.setdefault(template, []), recent.get(template, 0)
            while start < len(known) and known[start][2] < last - len(auto.templates[template]) - GAP_WORDS:
                start += 1
            recent[template] = start
            # Words that two runs cover count once.
            longer = [(covered + end - max(begin - 1, until), -since) for covered, since, to, until in known[start:]
                      if to < last and first - to <= GAP_WORDS and until < end]
            covered, since = max([(size, -first), *longer])
            known.append((covered, -since, last, end))
    spans = []
    for template, known in links.items():
        words_of, taken = len(auto.templates[template]), []
        for covered, first, last, _ in sorted(known, key=lambda link: (-link[0], link[1:])):
            if covered < COVERED * words_of:
                break
            at = bisect(taken, (first, last))
            if (at == 0 or taken[at - 1][1] < first) and (at == len(taken) or last < taken[at][0]):
                taken.insert(at, (first, last))
                spans.append((TEMPLATES[template][0], first, last, min(1.0, covered / words_of)))
    return sorted(spans, key=lambda s: s[1:3] + (s[0],))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Add ``n_words``, ``phrases`` and ``spans`` to every row (columns of these names are replaced).

    Null and empty texts have no words, phrases or spans. Rows are handled one
    by one, so repeated rows give repeated results.
    """
    documents = documents.drop("n_words", "phrases", "spans")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    place = pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())])
    span = pa.struct([*place, ("coverage", pa.float64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            found = [scan(text) for text in batch.column("text").to_pylist()]
            columns = [pa.array([n for n, _, _ in found], pa.int64()),
                       pa.array([[dict(zip(place.names, p, strict=True)) for p in ps] for _, ps, _ in found], pa.list_(place)),
                       pa.array([[dict(zip(span.names, s, strict=True)) for s in ss] for _, _, ss in found], pa.list_(span))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "n_words", "phrases", "spans"])

    return documents.mapInArrow(scanned, f"{kinds}, {FOUND}")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses of each document: phrase places, labels of phrases and templates, and the best template coverage."""
    found = scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
        labels("phrases.label").alias("base_labels"), labels("phrases.label", "spans.label").alias("labels"),
        F.greatest(F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)),
                   F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)).alias("score"),
        "spans")
