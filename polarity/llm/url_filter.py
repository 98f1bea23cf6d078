"""URL filters: host and path rules first, then a naive Bayes verdict on the words in the URL.

Host names run words together. A unigram language model, counted over the text
of all pages, splits them with the Viterbi algorithm. A multinomial naive Bayes
classifier then scores the words of host and path. It learns from the URLs with
and without a few seed words which other words go with them, and judges every
URL that no rule fits.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm import arrays
from polarity.session import cut_lineage, read_table

ALLOW, BLOCK = "allow", "block"
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
#: Words that mark a URL as an example of what to block.
SEED_WORDS = ["adult", "bet", "bets", "betting", "casino", "cheap", "escort", "jackpot", "loan", "pills", "poker", "porn", "sex", "spam",
              "viagra", "warez", "xxx"]
#: The language model keeps words with at least this share of all word occurrences, so at most 1 / share words.
WORD_SHARE = 1e-5
LONGEST_WORD = 24

_WORD = re.compile(rf"[a-z]{{1,{LONGEST_WORD}}}")
_PARTS = re.compile(r"[^\W\d_]+")
_UPPER = {c: c + 32 for c in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_UPPER), slash + path


class Rules:
    """Rules by host, looked up for a host and each domain above it."""

    def __init__(self, rules: dict[str, str]):
        self.verdicts, self.paths = rules, {}
        for rule in sorted(rules, key=len, reverse=True):
            host, _, path = rule.partition("/")
            self.paths.setdefault(host, []).append(("/" + path, rule))

    def match(self, host: str, path: str) -> str | None:
        """The longest rule that fits."""
        best, at = None, 0
        while host:
            for start, rule in self.paths.get(host[at:], ()):
                if path.startswith(start) and (best is None or len(rule) > len(best)):
                    best = rule
            at = host.find(".", at) + 1
            if not at:
                break
        return best


class Segmenter:
    """Splits run-together letters into the likeliest words of a unigram model."""

    def __init__(self, counts: dict[str, int], total: int):
        self.total = max(total, 1)
        self.cost = {w: math.log(self.total / n) for w, n in counts.items()}
        self.known: dict[str, tuple[str, ...]] = {}

    def split(self, text: str) -> tuple[str, ...]:
        if text not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[text] = self._split(text)
        return self.known[text]

    def _split(self, text: str) -> tuple[str, ...]:
        best, cut = [0.0], [0]
        for end in range(1, len(text) + 1):
            choices = []
            for start in range(max(0, end - LONGEST_WORD), end):
                word = text[start:end]
                # An unknown word costs more than any known one, and more with each letter.
                choices.append((best[start] + self.cost.get(word, math.log(self.total) + 2.5 * len(word)), start))
            cost, start = min(choices)
            best.append(cost)
            cut.append(start)
        words, end = [], len(text)
        while end:
            words.append(text[cut[end]:end])
            end = cut[end]
        return tuple(reversed(words))

    def words(self, host: str, path: str) -> list[str]:
        return [w for part in _PARTS.findall(host + path.lower()) for w in self.split(part)]


def count_words(texts: DataFrame, column: str) -> tuple[dict[str, int], int]:
    """Counts of the frequent words of a text column, and the number of all word occurrences."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, column, 8_000_000):
            found: Counter[str] = Counter()
            for text in batch.column(column).to_pylist():
                found.update(_WORD.findall((text or "").lower()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counts = cut_lineage(texts.select(column).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    kept = counts.filter(F.col("n") >= total * WORD_SHARE).collect()
    return {row["word"]: row["n"] for row in kept}, total


def _learn(pages: DataFrame, shared) -> tuple[dict[str, float], float]:
    """Log-odds of blocking for each word of the language model, and before any word.

    URLs with a seed word are the examples to block, all others those to allow.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, segmenter = shared.value
        seeds = set(SEED_WORDS)
        for batch in batches:
            found: Counter[tuple[str, bool]] = Counter()
            for url in batch.column("url").to_pylist():
                words = segmenter.words(*split_url(url))
                blocked = not seeds.isdisjoint(words)
                found.update((w, blocked) for w in {*words, ""} if not w or w in segmenter.cost)
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([b for _, b in found], pa.bool_()),
                                              pa.array(list(found.values()), pa.int64())], ["word", "blocked", "n"])

    rows = (pages.select("url").mapInArrow(counted, "word string, blocked boolean, n long")
            .groupBy("word").agg(F.sum(F.when(F.col("blocked"), F.col("n")).otherwise(0)).alias("b"),
                                 F.sum(F.when(F.col("blocked"), 0).otherwise(F.col("n"))).alias("a")).collect())
    counts = {row["word"]: (row["b"], row["a"]) for row in rows}
    urls = counts.pop("", (0, 0))  # counted once for each URL
    for word in SEED_WORDS:
        counts.setdefault(word, (1, 0))
    blocked, allowed = (sum(c[k] for c in counts.values()) + len(counts) for k in (0, 1))
    odds = {w: math.log((b + 1) / blocked) - math.log((a + 1) / allowed) for w, (b, a) in counts.items()}
    return odds, math.log((urls[0] + 1) / (urls[1] + 1))


def filter_urls(pages: DataFrame, rules: dict[str, str] | None = None, html: str = "html") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``words`` and ``score`` to every page.

    ``rules`` maps ``host/path`` to allow or block. A rule fits its host and all
    subdomains when the path starts with the rule's; the longest one decides.
    Without a fitting rule the classifier decides: block from a score above 0.
    Null URLs and those without ``://`` have an empty host, path and word list
    and are allowed. Columns of these names are replaced; repeated rows stay.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "words", "score")
    ruled = Rules(RULES if rules is None else rules)
    # The seed words are words also where the pages never write them.
    counts, total = count_words(pages, html)
    counts |= {w: max(counts.get(w, 0), math.ceil(total * WORD_SHARE), 1) for w in SEED_WORDS}
    context = pages.sparkSession.sparkContext
    tools = context.broadcast((ruled, Segmenter(counts, total)))
    learned = context.broadcast(_learn(pages, tools))
    rest = pages.drop(html) if html != "url" else pages

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (rules, segmenter), (odds, start) = tools.value, learned.value
        for batch in batches:
            rows = []
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                words, rule = segmenter.words(host, path), rules.match(host, path)
                score = start + sum(odds.get(w, 0.0) for w in words)
                rows.append((host, path, rule, rules.verdicts[rule] if rule else BLOCK if words and score > 0 else ALLOW, words, score))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.string()] * 4 + [pa.list_(pa.string()), pa.float64()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, map(list, columns), kinds)],
                                             [*batch.schema.names, "host", "path", "rule", "verdict", "words", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.mapInArrow(judged, f"{fields}, host string, path string, rule string, verdict string, words array<string>, score double")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every page, with the rule or the words behind it."""
    return filter_urls(read_table(spark, tables_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "host", "path", "rule", "verdict", "words", "score")
