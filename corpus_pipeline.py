"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes the previous stage's output and the data directory containing ``labels`` and ``benchmark``.
All stages but the last only filter rows and preserve any extra columns. Texts are never truncated, rows with a
null id are filtered normally but never treated as duplicates, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.llm.bpe import BytePairCodec
from scoutline.llm.corpus import (
    private_name,
    read_table,
    sanitize_text,
    with_struct_fields,
)
from scoutline.llm.decontamination import Benchmark
from scoutline.llm.language import LanguageIdentifier
from scoutline.llm.near_duplicates import NearDuplicateDetector
from scoutline.llm.quality import QualityFilter, get_trusted_texts
from scoutline.llm.queries import BYTE_TOKENIZER
from scoutline.models.iteration import IterationCheckpointer
from scoutline.sources.scratch import scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no words, or have much higher surprisal than those labelled good.

    Identical texts get the same result.
    """
    return QualityFilter().keep(
        docs, get_trusted_texts(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or tie or nearly tie between the languages in ``lang``."""
    return LanguageIdentifier.train(docs).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80 percent of their five-word shingles, keeping the lowest id per cluster.

    Exact duplicate rows are reduced to one. Texts that are null or contain no words are not clustered.
    """
    return NearDuplicateDetector().remove(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Texts that are null or contain no words are kept.
    """
    return Benchmark(read_table(spark, sf_dir, "benchmark")).remove_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode back to the text).

    Null text is encoded as an empty string. Existing columns with these names are overwritten.
    """
    round_trip_col = private_name("trip")
    encoded_df = docs.withColumn(
        round_trip_col, BytePairCodec(spark, BYTE_TOKENIZER).round_trip("text")
    )
    token_ids = F.col(round_trip_col)["token_ids"]
    decoded = F.col(round_trip_col)["decoded"]
    fields = F.struct(
        token_ids.alias("token_ids"),
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        (decoded == sanitize_text("text")).alias("lossless"),
    )
    return with_struct_fields(encoded_df, fields).drop("text", round_trip_col)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_clear_language),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing intermediate results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer("corpus")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        with scratch_scope(spark):
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn the documents of a data folder into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    args = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), args.data_dir).write.parquet(args.output)
