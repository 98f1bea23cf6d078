"""Mixing, URL filter, archives, vector search, components and the pipeline on small rows made up here."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from polarity.llm import exact_search, graph, mixing, url_filter, warc


def test_mixing_reaches_target_shares(spark):
    rows = [(n, f"text {n}", None if n % 50 == 0 else "large" if n % 5 else "small") for n in range(20_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copy", F.lit("clash"))
    equal = Counter(r["source"] for r in mixing.mix_sources(documents).collect())
    assert all(abs(n - 20_000 / 3) < 500 for n in equal.values()) and set(equal) == {None, "large", "small"}
    mixed = mixing.mix_sources(documents, {"large": 1, "small": 3}, epochs=2).collect()
    counts = Counter(r["source"] for r in mixed)
    assert abs(counts["large"] - 10_000) < 500 and abs(counts["small"] - 30_000) < 900 and counts[None] == 0
    copies = Counter(r["doc_id"] for r in mixed if r["source"] == "small")
    mean = 30_000 / sum(s == "small" for _, _, s in rows)
    variance = sum((copies[d] - mean) ** 2 for d, _, s in rows if s == "small") / sum(s == "small" for _, _, s in rows)
    assert variance == pytest.approx(mean, rel=0.1)  # as for any Poisson distribution
    assert [r["doc_id"] for r in mixed[:50]] != sorted(r["doc_id"] for r in mixed[:50])
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_mixing_keeps_all_columns(spark):
    names = ["mix_order", "mix_count", "mix_draw", "mix_source", "mix_below", "order", "draw", "count", "document", "a.b"]
    rows = [(n, None if n % 3 else "x", "s", *range(10)) for n in range(50)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, ["doc_id", "text", "source", *names]), epochs=3)
    assert mixed.columns == ["doc_id", "text", "source", *names, "copy"]
    assert {tuple(r)[3:-1] for r in mixed.collect()} == {tuple(range(10))}


def test_url_rules_and_verdicts(spark):
    urls = {1: "http://WWW.Example.com/en/x?y", 2: "https://a.example.com/en/", 3: "https://b.com", 4: "ftp://x.net/es/1#t", 5: None, 6: "no scheme", 7: "http://cheappills.example.org/buy",
            8: "http://gardenworld.example.org/roses", 9: "http://É.org?a://b/c", 10: "http://notcom/en/"}
    more = {100 + k: f"http://{'cheappills' if k % 4 == 0 else 'gardenworld'}.example.org/{k}" for k in range(40)}
    pages = spark.createDataFrame([(k, u, "<p>garden world roses buy more cheap pills</p>") for k, u in (urls | more).items()], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in url_filter.filter_urls(pages).collect()}
    assert [found[k]["rule"] for k in urls] == ["www.example.com/en/", "example.com/en/", None, "net/es/", None, None, None, None, None, None]
    assert (found[1]["host"], found[1]["path"]) == ("www.example.com", "/en/x") and found[9]["host"] == "É.org" and found[6]["host"] == found[5]["host"] == ""
    assert found[7]["words"][:2] == ["cheap", "pills"] and found[8]["words"][:2] == ["garden", "world"]
    assert [found[k]["verdict"] for k in (1, 2, 4, 5, 7, 8)] == ["allow", "block", "block", "allow", "block", "allow"]


def test_archives_round_trip(spark, tmp_path):
    pick = random.Random(1)
    long = "".join(pick.choice("aé\r\n<0€😀") for _ in range(100_000))
    pages = [(4, "http://a/ \r\nx", long), (3, None, long), (9, "u", "x" * 99), (8, "u", "x" * 99), (1, "u", None), (2, "u", ""), (None, "u", "WARC/1.1\r\n\r\n" * 20), (5, "u", "é" * 50), (7, "v", "é" * 50), (7, "v", "é" * 50)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archives"))
    found = warc.read_archives(spark, str(tmp_path / "archives")).collect()
    size = lambda p: len((p or "").encode())
    original = {4: 3, 7: 5}
    assert Counter((r["page_id"], r["payload_bytes"], r["refers_to"], r["record_type"], r["intact"]) for r in found) == Counter(
        (k, size(p), original.get(k), "revisit" if k in original else "response", True) for k, _, p in pages)
    for row in found:
        if row["record_type"] == "response":
            assert hashlib.sha256(row["payload"]).hexdigest() == row["digest"]
            assert bytes(row["payload"]) in {(p or "").encode() for k, _, p in pages if k == row["page_id"]}


def test_broken_chunks_are_told():
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert warc.http_payload(head + b"3;x=y\r\nabc\r\n0\r\n\r\n") == (b"abc", -1)
    for body in (b"", b"3\r\nab", b"3\r\nabcd\r\n0\r\n\r\n", b"zz\r\n"):
        assert warc.http_payload(head + body)[0] is None


def test_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "TREE_ROWS", 700)
    monkeypatch.setattr(exact_search, "PAGE_ROWS", 16)
    pick = random.Random(2)
    vectors = {n: [pick.choice((-3, 0, 1, 2)) for _ in range(6)] if n % 3 else [1, 1, 1, 1, 1, 1] for n in range(1500)}
    rows = [*vectors.items(), (0, vectors[0]), (None, [1] * 6), (9999, None)]
    found = exact_search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 100 == 0, 20).collect()
    expected = set()
    for query in range(0, 1500, 100):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), k) for k, v in vectors.items() if k != query)
        expected |= {(query, rank, k, -s) for rank, (s, k) in enumerate(scores[:20], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_search_with_large_numbers_and_several_lengths(spark):
    pick = random.Random(5)
    vectors = {n: [pick.randrange(-99, 99) for _ in range(3 + n % 2)] for n in range(120)}
    vectors |= {100: [2 ** 46 + 1, 3, -(2 ** 45)], 101: [2 ** 40, 7, 5, 1], 200: [], 300: [1] * 9}
    found = exact_search.top_k(spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>"), F.col("vec_id") % 100 < 2, 5).collect()
    expected = set()
    for query in (0, 1, 100, 101, 200, 300):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), k) for k, v in vectors.items() if k != query and len(v) == len(vectors[query]))
        expected |= {(query, rank, k, -s) for rank, (s, k) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in found} == expected
    assert exact_search.top_k(spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True)).collect() == []


def test_whole_numbers(spark):
    rows = [([0.5, -0.01],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), ([None, 1.0],), (None,)]
    assert [r[0] for r in spark.createDataFrame(rows, "v array<float>").select(exact_search.whole_numbers(F.col("v"))).collect()] == [[32, -1], None, None, None, None]


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(n, 5) for n in range(6, 40)] + [(200, 200), (301, 300), (300, 301)]
    found = {r["node"]: r["component"] for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{n: 100 for n in range(100, 161)}, **{n: 5 for n in range(5, 40)}, 300: 300, 301: 300}
