"""Fill-in-the-middle texts against a plain version of the same cuts, on texts made up here."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from polarity.llm import fill_in_middle as fim

TEXTS = ["", None, "a", "é€😀x", "one two  three\nfour", "  lead and trail \n", "x<P>y", "<S", "\n\n\n", "word " * 900, "😀é\n" * 700, "long " * 40_000]
PIECES = {"character": r"(?s).", "word": r"^\s+|\S+\s*", "line": r"[^\n]*\n|[^\n]+"}


def _plain_version(doc_id, text, unit):
    text = text or ""
    pieces = re.findall(PIECES[unit], text)
    assert "".join(pieces) == text
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(pieces), "plain", None, None, text
    a, b = sorted(x % (len(pieces) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(p) for p in (pieces[:a], pieces[a:b], pieces[b:]))
    if h[3] % 100 < 20:
        return len(pieces), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(pieces), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", fim.UNITS)
def test_equals_plain_version(spark, unit):
    rows = [(n, TEXTS[n % len(TEXTS)], n) for n in range(150)] + [(None, "no id", 1), (3, "é€😀x", 3), (7, "<S", 9)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form int")  # ``form`` is replaced
    made = fim.fill_in_middle(documents, unit).withColumn("back", fim.restored(fim.F.col("output"), fim.F.col("form"))).collect()
    found = sorted((str(r["doc_id"]), r["text"] or "", r["n_units"], r["form"], r["prefix_chars"] or 0, r["middle_chars"] or 0, r["output"]) for r in made)
    expected = []
    for doc_id, text, _ in rows:
        n, form, prefix, middle, output = _plain_version(doc_id, text, unit)
        expected.append((str(doc_id), text or "", n, form, prefix or 0, middle or 0, output))
    assert found == sorted(expected)
    assert all(r["back"] == (r["text"] or "") for r in made)
    assert all((r["prefix_chars"] is None) == (r["form"] == "plain") for r in made)
    assert {r["form"] for r in made} == {"plain", "psm", "spm"}


def test_empty_table_and_unknown_unit(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert fim.fill_in_middle(documents).collect() == []
    with pytest.raises(ValueError):
        fim.fill_in_middle(documents, "page")


def test_block_counts_at_every_place():
    pick = np.random.default_rng(4)
    for size in (0, 1, 255, 256, 257, 5000):
        units = pick.random(size) < 0.05
        counts = fim.BlockCounts(units, np.ones(size, bool))
        places = np.arange(size + 1)
        assert (counts.before(places) == np.column_stack([np.append(0, np.cumsum(units)), places])).all()
        starts = np.append(np.flatnonzero(units), size)
        assert (counts.place(np.arange(len(starts))) == starts).all()
