"""The shared cleaning rule and the tokeniser."""

from __future__ import annotations

from pyspark.sql import functions as F

from polarity.functions import text as T
from polarity.sources.reviews import ingest_review_files


def _clean(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r["c"] for r in df.select("i", T.clean_text(F.col("t")).alias("c")).orderBy("i").collect()]


def test_clean_example(spark):
    assert _clean(spark, ["I am NOT<br /> happy &amp; satisfied!  "]) == ["i am not happy & satisfied!"]


def test_tags_become_space_and_decoded_tags_stay_text(spark):
    assert _clean(spark, ["good<br>movie", "a &lt;b&gt; c", "<p><i></i></p>"]) == ["good movie", "a <b> c", ""]


def test_unicode_whitespace_collapses(spark):
    raw = "a b c\u001cd\u0085e\tf\ng　h"
    assert _clean(spark, [raw]) == ["a b c d e f g h"]


def test_entities_named_numeric_and_legacy(spark):
    assert _clean(spark, ["caf&eacute; &#39;x&#x27; &nbsp;y &copy2026 &am &amp"]) == \
        ["café 'x' y ©2026 &am &"]


def test_clean_is_idempotent_and_final_sigma(spark):
    once = _clean(spark, ["ΟΔΟΣ <b>ΑΣ</b>"])[0]
    assert once == "οδος ας"
    assert _clean(spark, [once]) == [once]


def test_tokens_and_bigrams_bridge_single_characters(spark):
    df = spark.createDataFrame([("don't a good film_1 x 42",)], "t string")
    row = df.select(T.tokens(F.col("t")).alias("tok"), T.terms(F.col("t")).alias("terms")).first()
    assert row["tok"] == ["don", "good", "film_1", "42"]
    assert row["terms"] == ["don", "good", "film_1", "42", "don good", "good film_1", "film_1 42"]


def test_empty_and_single_token_texts_have_no_bigrams(spark):
    df = spark.createDataFrame([("",), ("word",), ("a b c",)], "t string")
    got = [r[0] for r in df.select(T.terms(F.col("t"))).collect()]
    assert got == [[], ["word"], []]


def test_length_groups_are_half_open(spark):
    df = spark.createDataFrame([(n,) for n in (0, 99, 100, 299, 300)], "n int")
    got = [r[0] for r in df.select(T.length_group(F.col("n"))).collect()]
    assert got == ["<100 words", "<100 words", "100–299 words", "100–299 words", ">=300 words"]
