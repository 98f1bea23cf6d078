"""Text normalisation and tokenisation as Spark Column expressions.

One cleaning rule serves the audit, training and scoring, so a review and a
scoring request with the same words always get the same features:

1. every ``<...>`` tag becomes one space (``good<br>movie`` stays two words);
2. HTML character references are decoded as a browser decodes them in text;
3. Unicode full lower-casing;
4. every run of Unicode white space becomes one space, ends trimmed.

Steps 1, 3 and 4 and the tokeniser run inside the JVM. Step 2 has no built-in
equivalent (HTML5 defines 2,231 named references plus legacy forms without a
semicolon), so it is an Arrow-batched pandas UDF over the standard library
decoder that only touches values containing ``&``.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A tag: "<", then anything but ">", then ">".
TAG_PATTERN = r"<[^>]*>"
# Unicode white space: Java's \s is ASCII-only, so the information separators
# U+001C-U+001F, NEXT LINE U+0085 and the separator categories are added.
WHITESPACE_PATTERN = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]+"
# A token: a run of at least two word characters (letters, digits and numerals
# of any script, underscore). Single characters are dropped.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Review length groups for accuracy-by-length reports: half-open word ranges.
LENGTH_GROUPS = (("<100 words", 0, 100), ("100–299 words", 100, 300), (">=300 words", 300, None))


@F.pandas_udf(StringType())
def unescape_html(values: pd.Series) -> pd.Series:
    """Decode HTML character references (named, decimal, hex, legacy forms)."""
    return values.map(lambda v: html.unescape(v) if isinstance(v, str) and "&" in v else v)


def strip_tags(text: Column) -> Column:
    return F.regexp_replace(text, TAG_PATTERN, " ")


def collapse_whitespace(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, WHITESPACE_PATTERN, " "))


def clean_text(text: Column) -> Column:
    """The shared normalisation: tags, references, lower case, white space.

    Only texts with an ``&`` travel to Python and back.
    """
    decoded = unescape_html(F.when(F.contains(text, F.lit("&")), strip_tags(text)))
    return collapse_whitespace(F.lower(F.coalesce(decoded, strip_tags(text))))


def text_hash(clean: Column) -> Column:
    """SHA-256 of the UTF-8 bytes of the clean text, lower-case hex."""
    return F.sha2(clean, 256)


def word_count(clean: Column) -> Column:
    """Number of space-separated pieces of a clean text (0 for the empty text)."""
    return F.when(clean == "", F.lit(0)).otherwise(F.size(F.split(clean, " ")))


def length_group(words: Column) -> Column:
    expr = None
    for name, lo, hi in LENGTH_GROUPS:
        cond = words >= lo if hi is None else words < hi
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def excerpt(text: Column, chars: int = 1500) -> Column:
    """The first ``chars`` code points of a text."""
    return F.substring(text, 1, chars)


def tokens(clean: Column) -> Column:
    """Tokens in text order, as the feature extractor sees them."""
    return F.regexp_extract_all(clean, F.lit(TOKEN_PATTERN), 0)


def ngrams(toks: Column, n: int) -> Column:
    """Consecutive ``n``-token sequences joined by one space."""
    if n == 1:
        return toks
    size = F.size(toks)
    return F.when(size >= n, F.transform(
        F.sequence(F.lit(0), size - n),
        lambda i: F.concat_ws(" ", *[F.get(toks, i + k) for k in range(n)]),
    )).otherwise(F.array().cast("array<string>"))


def terms_from_tokens(toks: Column, ngram_max: int = 2) -> Column:
    """Unigrams, then bigrams, ... up to ``ngram_max``-grams over the kept tokens.

    N-grams join kept tokens, so they bridge dropped one-character tokens.
    Pass a column that already holds the tokens so the regex runs once.
    """
    return F.concat(*[ngrams(toks, n) for n in range(1, ngram_max + 1)])


def terms(clean: Column, ngram_max: int = 2) -> Column:
    return terms_from_tokens(tokens(clean), ngram_max)
