"""The corpus pipeline on the small test tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_shrink_and_clean_the_corpus(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, odd).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        counts.append(docs.count())
        assert docs.columns[:len(columns)] == columns
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] and counts[5] > 0
    assert docs.filter("text rlike '[a-z0-9]@[a-z0-9]+[.]example'").count() == 0


def _stage(spark, folder, stage, rows):
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{folder}/documents")
    kept = stage(spark, spark.read.parquet(f"{folder}/documents"), str(folder)).collect()
    return sorted(map(tuple, kept), key=str)


def test_benchmark_items_go_whatever_the_id(spark, tmp_path):
    """All texts are made up for this test."""
    item, other = (" ".join(f"{word}{n}" for n in range(40)) for word in ("item", "other"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"so {item} it ends"), (None, other), (7, item), (7, f"{other} 7"), (8, None)]
    assert _stage(spark, tmp_path, corpus_pipeline.keep_uncontaminated, rows) == sorted([(None, other), (7, f"{other} 7"), (8, None)], key=str)


def test_near_copies_go_whatever_the_id(spark, tmp_path):
    """All texts are made up for this test."""
    first, second, third = (" ".join(f"{word}{n}" for n in range(60)) for word in ("first", "second", "third"))
    rows = [(1, first), (1, first), (1, second), (2, f"{second} more"), (None, f"{first} more"), (None, third), (None, third), (3, ""), (3, ""), (4, ""), (4, None)]
    kept = [(1, first), (1, second), (None, third), (3, ""), (4, ""), (4, None)]
    assert _stage(spark, tmp_path, corpus_pipeline.keep_one_of_each, rows) == sorted(kept, key=str)
