"""Removal of repeated passages against a plain version, on texts made up here."""

from __future__ import annotations

import random

from polarity.llm import repeated_words as rw


def _plain_version(rows):
    words = {i: (t or "").encode().split() for i, t in rows if i is not None}
    first = {}
    for i, own in words.items():
        for at in range(len(own) - 12):
            key = tuple(own[at:at + 13])
            first[key] = min(first.get(key, i), i)
    result = []
    for i, text in rows:
        own = (text or "").encode().split()
        gone = set()
        for at in range(len(own) - 12):
            if i is not None and first[tuple(own[at:at + 13])] < i:
                gone.update(range(at, at + 13))
        result.append((str(i), len(own), len(gone), b" ".join(w for n, w in enumerate(own) if n not in gone).decode()))
    return sorted(result)


def _texts(count):
    pick = random.Random(8)
    word = lambda: pick.choice("ab é😀 the of Of to tree x yy zzz".split())
    passages = [[word() for _ in range(pick.choice((6, 12, 13, 14, 20, 40)))] for _ in range(12)]
    common = "one line that stands in very many of these texts and never changes at all".split()
    texts = []
    for n in range(count):
        parts = []
        for _ in range(pick.randrange(6)):
            parts += pick.choice(passages) if pick.random() < 0.6 else [f"own{pick.randrange(10**6)}" for _ in range(pick.randrange(9))]
            if pick.random() < 0.5:
                parts += common
        texts.append(pick.choice((" ", "\n", " \t ")).join(parts))
    texts[10:16] = [texts[3]] * 6
    return texts


def test_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(rw, "GATHERED", 300)  # many exchanges, as for a large table
    rows = list(enumerate(_texts(400)))
    random.Random(1).shuffle(rows)
    rows += [(None, rows[0][1]), (500, None), (501, ""), (502, " \n"), rows[5], rows[7], (503, "word " * 30_000), (504, "word " * 13), (505, "word " * 12), (-1, rows[9][1])]
    found = rw.remove_repeated_words(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_removed"], r["kept"]) for r in found.collect()) == _plain_version(rows)


def test_difference_cover():
    assert {(a - b) % rw.PERIOD for a in rw.COVER for b in rw.COVER} == set(range(rw.PERIOD))


def test_empty_table(spark):
    assert rw.remove_repeated_words(spark.createDataFrame([], "doc_id long, text string")).collect() == []
