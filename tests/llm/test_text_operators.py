"""The operators over document texts, against plain statements of the same rules on small rows made up here."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from polarity.llm import decontamination, licenses, near_duplicates, quality, repeated_text, suffixes

SCHEMA = "doc_id long, text string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "rd", "st", "lle", "va", "é")]


def _text(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, a shared passage, short, empty, null and very long texts, and a repeated row."""
    base, passage = _text(1, 120), _text(2, 60)
    near = [" ".join(w if k != 7 * n + 3 else "other" for k, w in enumerate(base.split())) for n in range(12)]
    texts = [base, base.upper().lower(), *near, *(f"{_text(10 + n, 30)} {passage} {_text(50 + n, 30)}" for n in range(8)),
             "", None, "two words", "two  words", "one", _text(3, 20_000), "ab" * 400, " \t\n", "\u00a0"]
    return [*enumerate(texts, 1), (1, base), (None, base), (None, None)]


def test_near_duplicates_match_all_pairs(spark, rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()

    known = {d: shingles(t) for d, t in rows if d is not None}
    component = {d: d for d in known}
    changed = True
    while changed:
        changed = False
        for a, x in known.items():
            for b, y in known.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y) and component[a] > component[b]:
                    component[a], changed = component[b], True
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found if r["doc_id"] is not None} == {(d, len(s), component[d]) for d, s in known.items()}
    assert all(r["component_id"] is None for r in found if r["doc_id"] is None)


def test_segments_leave_no_pair_out():
    for band in range(30):
        size = near_duplicates.BANDS[band + 1] - 1
        most = 2 * size * 25 // 175
        for sets in (1, 1000, 10 ** 6):
            count, tolerant = near_duplicates.segments(band, sets)
            assert 0 <= tolerant <= count and count + tolerant > most


def test_a_common_passage_makes_no_candidates(spark, monkeypatch):
    """Texts of which half is the same passage are not similar enough, so they are not compared one with another."""
    passage, compared, verified = _text(2, 60), [], near_duplicates._verified
    rows = [(n, f"{_text(100 + n // 2, 60)} {passage}{' end' * (n % 2)}") for n in range(80)]
    monkeypatch.setattr(near_duplicates, "_verified", lambda pairs, sets: compared.append(pairs.count()) or verified(pairs, sets))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {n: n // 2 * 2 for n in range(80)}
    assert sum(compared) < 400  # of 3,160 pairs


def test_changed_copies_are_compared_with_their_common_text(spark, monkeypatch):
    """A large group of changed copies is linked by comparing each with the text they come from, not with one another."""
    base, compared, verified = _text(4, 300).split(), [], near_duplicates._verified

    def changed(n):
        pick = random.Random(n)
        places = set(pick.sample(range(300), n % 8))
        return " ".join(f"new{n}x{k}" if k in places else word for k, word in enumerate(base))

    rows = [(n, changed(n)) for n in range(160)]
    monkeypatch.setattr(near_duplicates, "_verified", lambda pairs, sets: compared.append(pairs.count()) or verified(pairs, sets))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["component_id"] for r in found} == {0}
    assert compared[1:] == [0]  # no pair is left for the comparison of all that are apart


def _without_repeats(rows):
    seen, result = set(), {}
    for doc_id, text in sorted((d, (t or "").encode()) for d, t in dict(r for r in rows if r[0] is not None).items()):
        gone = set()
        for k in range(len(text) - 99):
            window = text[k:k + 100]
            if window in seen:
                gone.update(range(k, k + 100))
            seen.add(window)
        result[doc_id] = bytes(b for k, b in enumerate(text) if k not in gone)
    return result


def test_repeated_text_matches_all_windows(spark, rows):
    expected = _without_repeats(rows)
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for row in found:
        if row["doc_id"] is None:
            assert len(row["kept"]) == row["n_bytes"]
        else:
            assert bytes(row["kept"]) == expected[row["doc_id"]]
            assert row["n_bytes"] - len(row["kept"]) == sum(r["end"] - r["start"] for r in row["removed"])


def test_unlike_text_around_a_shared_anchor_stays(spark):
    """The texts are made up: only their middle is equal, and so are the lower 32 bits of their content hashes."""
    rows = [(n, f"{n:034d}pgtptqsbxvyrnigkjuvddjmvwltkpctp{n:034d}") for n in (90760, 108115)]
    found = {r["doc_id"]: bytes(r["kept"]).decode() for r in repeated_text.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == dict(rows)


def test_merge_gives_order_and_common_prefixes():
    pick = random.Random(4)
    for _ in range(100):
        runs = [sorted("".join(pick.choice("ab") for _ in range(pick.randrange(9))).encode() for _ in range(pick.randrange(8))) for _ in range(pick.randrange(1, 7))]
        merged = list(suffixes.merged([suffixes.front_coded(r) for r in runs]))
        assert [m[3] for m in merged] == sorted(t for r in runs for t in r)
        for (*_, before), (_, _, shared, text) in zip(merged, merged[1:]):
            assert text[:shared] == before[:shared] and (before[shared:shared + 1] != text[shared:shared + 1] or shared == len(before) == len(text))


def test_benchmark_items_are_found(spark):
    items = [(n, _text(100 + n, 12 + 5 * n)) for n in range(8)] + [(90, None), (91, ""), (92, "only two"), (None, "no id")]
    changed = items[7][1].split()
    changed[20] = "changed"
    documents = [(n, f"{_text(200 + n, 40)} {t.upper() if n % 2 else t} {_text(300 + n, 40)}") for n, t in items[:8]]
    documents += [(20, " ".join(changed)), (21, _text(400, 500)), (22, None), (23, ""), (24, "so only two here"), (0, documents[0][1])]
    found = decontamination.find_items(spark.createDataFrame(documents, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0), *((n, n) for n in range(8)), (20, 7)]
    assert all((r["similarity"] == 1.0) == (r["doc_id"] != 20) and r["similarity"] >= 0.75 for r in found)
    assert found[0]["first_word"] == 40


def test_fingerprint_tables_give_all_within_the_radius():
    import numpy as np
    items = decontamination.Items(list(range(300)), [np.random.default_rng(n).integers(0, 2 ** 63, 9).astype(np.uint64) for n in range(300)])
    near = np.array([[bin(int.from_bytes(bytes(a ^ b))).count("1") <= decontamination.RADIUS for b in items.prints] for a in items.prints[:40]])
    windows, found = items.within_radius(items.prints[:40], 9)
    assert set(zip(windows.tolist(), found.tolist())) == set(zip(*map(list, np.nonzero(near))))


def test_licenses(spark):
    notice = licenses.TEMPLATES[1][1]
    texts = {1: "X. All rights reserved. ALL RIGHTS RESERVED", 2: f"Intro {notice} end", 3: None, 4: "", 5: notice[:60], 6: "CC BY-NC 4.0 éall rights reserved",
             7: notice.replace("free of charge", "gratis")}
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(list(texts.items()), SCHEMA).withColumn("spans", F.lit("clash"))).collect()}
    assert [(p["label"], p["first"]) for p in found[1]["phrases"]] == [("reserved", 1), ("reserved", 4)]
    assert [(s["label"], s["first"], s["coverage"]) for s in found[2]["spans"]] == [("mit", 1, 1.0)]
    assert found[3]["n_words"] == found[4]["n_words"] == 0 and not found[5]["spans"]
    assert [p["label"] for p in found[6]["phrases"]] == ["cc-by"]
    assert found[7]["spans"][0]["label"] == "mit" and 0.8 <= found[7]["spans"][0]["coverage"] < 1


def test_license_after_a_stray_match_of_its_own_words():
    notice = licenses.TEMPLATES[1][1]
    size = len(licenses.words(notice))
    stray = "copies of the Software, "
    assert licenses.scan(stray + notice)[2] == [("mit", 4, 3 + size, 1.0)]
    assert licenses.scan(stray + notice + " and " + stray + notice + " " + stray)[2] == [("mit", 4, 3 + size, 1.0), ("mit", 9 + size, 8 + 2 * size, 1.0)]
    # A notice with foreign words inside is one span over all of it.
    cut = notice.replace("including", "[page 2] including")
    (label, first, last, coverage), = licenses.scan(stray * 30 + cut)[2]
    assert (label, first, last, coverage) == ("mit", 120, 121 + size, 1.0)


def test_quality_on_held_out_documents(spark):
    rows = [(n, _text(n, 60) if n % 3 else " ".join(f"{w}$$" for w in _text(n, 60).split()), int(n % 3 > 0)) for n in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(frame.select("doc_id", "text"), frame.filter("doc_id < 400").select("doc_id", "quality"))
    scored = quality.score(frame.filter("doc_id >= 400"), model).collect()
    assert sum((r["quality_score"] >= 0.5) == r["quality"] for r in scored) >= 0.97 * len(scored)
    odd = quality.score(spark.createDataFrame([(1, None), (2, ""), (3, "x")], SCHEMA), model).collect()
    assert all(0 <= r["quality_score"] <= 1 for r in odd)
