"""Scan of a file tree, manifests, link discovery, CSV round trip and the request log."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from polarity.plans import jobs
from polarity.sources import reviews as R


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_file_tree_scan_keeps_labelled_valid_files(spark):
    root = tempfile.mkdtemp(prefix="polarity-tree-")
    for split in ("train", "test"):
        for sentiment, rating in (("pos", 9), ("neg", 2)):
            _write(root, f"aclImdb/{split}/{sentiment}/0_{rating}.txt", f"{split} {sentiment} text".encode())
    _write(root, "aclImdb/train/unsup/5_0.txt", b"unlabelled")
    _write(root, "aclImdb/README", b"readme")
    _write(root, "aclImdb/train/pos/1_x.txt", b"bad name")
    _write(root, "aclImdb/train/pos/2_8.txt", b"\xc3\x28")  # invalid UTF-8, made up for the test
    _write(root, "aclImdb/test/neg/3_1.txt", b"a" * (2 * 1024 * 1024 + 1))
    files = R.read_file_tree(spark, root)
    assert files.count() == 9
    ids = sorted(r["id"] for r in R.ingest_review_files(files).collect())
    assert ids == ["test/neg/0", "test/pos/0", "train/neg/0", "train/pos/0"]
    refused = {r["path"]: r["reason"] for r in R.reject_bad_review_files(files).collect()}
    assert refused == {"aclImdb/train/pos/2_8.txt": "invalid_utf8", "aclImdb/test/neg/3_1.txt": "too_large"}
    balance = R.corpus_balance(R.ingest_review_files(files))
    assert {r["balanced"] for r in balance.collect()} == {True}


def test_strict_utf8_rejects_overlong_and_surrogates(spark):
    rows = [("aclImdb/train/pos/1_9.txt", b"\xc0\xaf"), ("aclImdb/train/pos/2_9.txt", b"\xed\xa0\x80"),
            ("aclImdb/train/pos/3_9.txt", b"\x80abc"), ("aclImdb/train/pos/4_9.txt", "ok é 😀".encode())]
    files = spark.createDataFrame([(p, len(c), c) for p, c in rows], "path string, length bigint, content binary")
    refused = sorted(r["path"] for r in R.reject_bad_review_files(files).collect())
    assert refused == [p for p, _ in rows[:3]]


def test_balance_flags_missing_or_unequal_groups(spark):
    raw = spark.createDataFrame([("a", "train", 1), ("b", "train", 0), ("c", "test", 1)],
                                "id string, split string, label int")
    assert {r["balanced"] for r in R.corpus_balance(raw).collect()} == {False}


def test_strict_manifest_stops_the_run(spark, sf0001):
    with pytest.raises(ValueError, match="manifest"):
        jobs.verify_file_manifest(spark, sf0001, strict=True)


def test_file_tree_below_a_uri_and_a_path_with_a_newline(spark, tmp_path):
    from polarity.sources import reviews
    folder = tmp_path / "aclImdb" / "train" / "pos"
    folder.mkdir(parents=True)
    (folder / "7_9.txt").write_text("fine")
    (folder / "8_9.txt\n").write_text("odd name")
    for root in (str(tmp_path), f"file://{tmp_path}"):
        rows = reviews.ingest_review_files(reviews.read_file_tree(spark, root)).collect()
        assert [r["id"] for r in rows] == ["train/pos/7"]
