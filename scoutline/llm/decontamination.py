"""Detect benchmark contamination in a corpus and remove the matching spans or whole documents.

A word is a run of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased. A window is
``window_words`` consecutive words of a benchmark item, or the entire item if it is shorter. Window hashes are
broadcast so the corpus can be scanned without a shuffle. Only hash matches are shuffled and verified word by word.
This module uses only built-in Spark SQL functions.
"""

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.functions.evaluation import evaluate_once
from scoutline.llm.corpus import (
    private_name,
    text_digest,
    sanitize_text,
    with_struct_fields,
)
from scoutline.llm.joins import sparse_join, materialize_compact
from scoutline.operators.skew import skew_join

_SYMBOLS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# List characters individually: Java's regex engine compiles them to a lookup table, but tests ranges sequentially.
_SEPARATORS = "".join(rf"\x{ord(char):02X}" for char in _SYMBOLS)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def _split_words(text_col: str) -> Column:
    cleaned = F.translate(
        sanitize_text(text_col),
        ascii_uppercase + _SYMBOLS,
        ascii_lowercase + " " * len(_SYMBOLS),
    )
    return F.array_remove(F.split(cleaned, " "), "")


def _windows(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per sliding ``window`` of ``length`` words, with its start index in ``first``."""
    starts = F.sequence(F.lit(0), F.size("words") - F.col("length"))
    exploded = df.filter(F.col("length").between(1, F.size("words"))).withColumn(
        "first", F.explode(starts)
    )
    return exploded.withColumn(
        "window", F.slice("words", F.col("first") + 1, F.col("length"))
    )


def _remove_contaminated_words(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Return only the contaminated rows, with the words at ``hit_words`` removed from their text."""
    hit_words = private_name("hit_words")
    parts = private_name("parts")
    joined = sparse_join(
        docs,
        text_digest("text"),
        hits.select("digest", F.col("hit_words").alias(hit_words)),
        "inner",
    )
    words_with_separators = F.regexp_extract_all(
        sanitize_text("text"), F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
    )
    clean_positions = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), hit_words)
    clean_text = F.array_join(
        F.transform(clean_positions, lambda position: F.get(parts, position)), ""
    )
    leading_separators = F.regexp_extract(
        sanitize_text("text"), f"^[{_SEPARATORS}]*", 0
    )
    tokenized = joined.withColumn(parts, evaluate_once(words_with_separators))
    return tokenized.withColumn("text", F.concat(leading_separators, clean_text)).drop(
        hit_words, parts
    )


class Benchmark:
    """Index of the word windows in a benchmark table with ``item_id`` and ``text`` columns.

    Each pass broadcasts up to roughly ``hashes_per_pass`` hashes, so larger benchmarks need more passes over the
    corpus. Null and empty texts have no words. Items with a null id still match, but are omitted from ``item_ids``.
    Results depend only on a document's ``text``, so duplicate rows and null ids need no special handling.
    """

    def __init__(
        self, items: DataFrame, window_words: int = 10, hashes_per_pass: int = 4_000_000
    ):
        if window_words < 1:
            raise ValueError("A window needs one word or more")
        tokenized = items.select(
            "item_id", evaluate_once(_split_words("text")).alias("words")
        )
        windows = _windows(
            tokenized.withColumn(
                "length", F.least(F.size("words"), F.lit(window_words))
            )
        )
        self._windows = materialize_compact(
            windows.select("item_id", "window").distinct(), "windows"
        )
        num_windows, self._lengths = self._windows.agg(
            F.count("*"), F.collect_set(F.size("window"))
        ).first()
        self._passes = max(1, math.ceil(num_windows / hashes_per_pass))

    def report(self, docs: DataFrame) -> DataFrame:
        """Add contamination metrics to every row, replacing existing columns with the same names.

        ``n_words`` is the total word count, ``hit_words`` holds the zero-based positions of words in a matching window,
        and ``n_hit`` is their count. ``item_ids`` lists the matching items, and ``contaminated`` is ``n_hit > 0``.
        """
        digest, match, n_words = map(private_name, ("digest", "found", "n_words"))
        counted = docs.withColumn(
            n_words,
            F.regexp_count(sanitize_text("text"), F.lit(_WORD_PATTERN)).cast("bigint"),
        )
        hits = self._hits(docs).select(
            F.col("digest").alias(digest),
            F.struct("hit_words", "item_ids").alias(match),
        )
        joined = counted.withColumn(digest, text_digest("text")).join(
            hits, digest, "left"
        )
        hit_words = F.coalesce(F.col(match)["hit_words"], F.array())
        metrics = F.struct(
            F.col(n_words).alias("n_words"),
            hit_words.alias("hit_words"),
            F.size(hit_words).cast("bigint").alias("n_hit"),
            F.coalesce(F.col(match)["item_ids"], F.array()).alias("item_ids"),
            F.col(match).isNotNull().alias("contaminated"),
        )
        return with_struct_fields(joined, metrics).drop(digest, match, n_words)

    def remove_documents(self, docs: DataFrame) -> DataFrame:
        """Drop rows whose text contains a benchmark window."""
        return sparse_join(
            docs, text_digest("text"), self._hits(docs).select("digest"), "anti"
        )

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Remove contaminated words and their trailing separators, keeping every row.

        Repeats until no matches remain, since removing a span can create a new match. Clean rows are unchanged.
        """
        clean_dfs = []
        while not (hits := self._hits(docs)).isEmpty():
            clean_dfs.append(
                sparse_join(docs, text_digest("text"), hits.select("digest"), "anti")
            )
            docs = materialize_compact(_remove_contaminated_words(docs, hits), "cut")
        return reduce(DataFrame.union, clean_dfs, docs)

    def _hits(self, docs: DataFrame) -> DataFrame:
        """Return ``hit_words`` and ``item_ids`` for each contaminated text, keyed by ``digest``."""
        matches = reduce(
            DataFrame.union,
            (
                self._hash_matches(docs, pass_index)
                for pass_index in range(self._passes)
            ),
        )
        candidates = matches.groupBy("digest", "window").agg(
            F.collect_set("first").alias("firsts")
        )
        matched_items = skew_join(candidates.drop("firsts"), self._windows, ["window"])
        item_ids = matched_items.groupBy("digest").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )

        verified = skew_join(
            candidates, self._windows.select("window").distinct(), ["window"]
        )
        spans = verified.select(
            "digest",
            F.size("window").alias("length"),
            F.explode("firsts").alias("first"),
        )
        positions = spans.selectExpr(
            "digest", "explode(sequence(first, first + length - 1)) AS place"
        )
        hit_words = positions.groupBy("digest").agg(
            F.sort_array(F.collect_set("place")).alias("hit_words")
        )
        return materialize_compact(hit_words.join(item_ids, "digest"), "hits")

    def _hash_matches(self, docs: DataFrame, pass_index: int) -> DataFrame:
        """Find document windows that match a benchmark hash in this pass, deduplicated across identical texts."""
        hashes = self._windows.select(F.xxhash64("window").alias("hash"))
        hashes = hashes.filter(
            F.pmod("hash", F.lit(self._passes)) == pass_index
        ).distinct()
        with_digest = docs.select(text_digest("text").alias("digest"), "text")
        tokenized = with_digest.select(
            "digest", evaluate_once(_split_words("text")).alias("words")
        )
        windows = _windows(
            tokenized.withColumn(
                "length", F.explode(F.lit(self._lengths).cast("array<int>"))
            )
        )
        matches = windows.join(
            F.broadcast(hashes), F.xxhash64("window") == F.col("hash")
        )
        return materialize_compact(
            matches.select("digest", "first", "window").distinct(), "matches"
        )
