"""Queries that run each text operator over its full input table in a data directory."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.llm.bpe import BytePairCodec
from scoutline.llm.corpus import read_table, sanitize_text, with_struct_fields
from scoutline.llm.decontamination import Benchmark
from scoutline.llm.language import LanguageIdentifier
from scoutline.llm.near_duplicates import NearDuplicateDetector
from scoutline.llm.quality import QualityFilter, get_trusted_texts
from scoutline.llm.tasks import flatten_lists
from scoutline.llm.token_counts import TokenCounter
from scoutline.llm.token_store import TokenStore
from scoutline.llm.toxicity import ToxicityClassifier
from scoutline.sources.scratch import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training to measure model accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking at 80% Jaccard similarity of word bigrams."""
    return NearDuplicateDetector(shingle_words=2).groups(
        read_table(spark, data_dir, "documents")
    )


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how much of it fits in a 1024-token context window."""
    docs = read_table(spark, data_dir, "documents")
    with_sizes = docs.select(
        "doc_id",
        "text",
        F.octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
    )
    return with_struct_fields(
        with_sizes, TokenCounter(spark, BYTE_TOKENIZER).budget("text", CONTEXT_TOKENS)
    ).drop("text")


def _crc32(id_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    checksums = [
        zlib.crc32(part)
        for part in np.split(ids.astype("<i4", copy=False), offsets[1:])[:-1]
    ]
    return pa.array(checksums, pa.int64())


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read them back and return each one's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    store = TokenStore.write(
        docs, scratch_path(spark, "tokens"), BYTE_TOKENIZER, end_id=0
    )
    checksum = F.arrow_udf(_crc32, "bigint")("token_ids")
    return store.documents().select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries built from the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageIdentifier.train(docs.filter(~held_out())).identify(docs)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return with_struct_fields(
        docs, BytePairCodec(spark, WORD_TOKENIZER).round_trip("text")
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by a benchmark 10-gram, and which items match."""
    report = Benchmark(read_table(spark, data_dir, "benchmark")).report(
        read_table(spark, data_dir, "documents")
    )
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using a classifier fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scored = ToxicityClassifier.train(docs, labels.filter(~held_out())).score(docs)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        "terms",
        "evidence",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of the texts labelled high quality, and whether it is accepted."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    assessed = QualityFilter().assess(docs, get_trusted_texts(docs, labels))
    return assessed.select(
        "doc_id", "lang", "n_words", "perplexity", "max_perplexity", "accepted"
    )


QUERIES = {
    query.__name__: query
    for query in [
        quality_verdicts,
        predicted_languages,
        toxicity_scores,
        near_duplicate_groups,
        benchmark_overlap,
        token_budgets,
        round_trip_digests,
        stored_token_checksums,
    ]
}
