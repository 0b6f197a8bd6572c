"""Join and scratch table helpers that minimize shuffling and disk usage for corpus text."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.llm.corpus import private_name, sanitize_text
from scoutline.operators.skew import flag_possible_matches
from scoutline.session import settings
from scoutline.sources.scratch import materialize, temporarily_stored

_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.writer.version": "v2",
}


def sparse_join(
    rows: DataFrame,
    key: Column,
    lookup: DataFrame,
    how: Literal["inner", "left", "anti"],
) -> DataFrame:
    """Join wide rows to a lookup table that matches few of them, shuffling only the candidate matches.

    The first column of ``lookup`` is the join key. It must be unique and have the same type as ``key``, and is
    dropped from the result. A bounded-size bitmap prefilters rows for an exact join, where adaptive query execution
    can split skewed keys. Both inputs are read twice.
    """
    join_key, key_hash, may_match, matched = map(
        private_name, ("key", "spread", "may_match", "found")
    )
    keyed = lookup.withColumnRenamed(lookup.columns[0], join_key).withColumns(
        {key_hash: F.hash(join_key), matched: F.lit(True)}
    )
    flagged = flag_possible_matches(
        rows.withColumn(join_key, key), keyed, [join_key], may_match
    )
    candidates = flagged.filter(may_match).withColumn(key_hash, F.hash(join_key))
    joined = candidates.join(
        keyed, [key_hash, join_key], "inner" if how == "inner" else "left"
    )
    if how == "anti":
        joined = joined.filter(F.col(matched).isNull())
    if how != "inner":
        joined = joined.unionByName(
            flagged.filter(~F.col(may_match)), allowMissingColumns=True
        )
    return joined.drop(join_key, key_hash, may_match, matched)


def materialize_compact(rows: DataFrame, label: str) -> DataFrame:
    """Materialize rows to a compressed scratch table on shared storage and clean up the shuffle files."""
    with settings(rows.sparkSession, _LOW_DISK_CONF):
        return materialize(rows, label)


@contextmanager
def briefly_stored(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize rows like ``materialize_compact``, keeping the table only until the ``with`` block exits."""
    with ExitStack() as stack:
        with settings(rows.sparkSession, _LOW_DISK_CONF):
            table = stack.enter_context(temporarily_stored(rows, label))
        yield table


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, *extra_cols: str
) -> DataFrame:
    """Return each distinct ``text`` labelled 0 or 1, with its ``label`` and minimum ``doc_id``.

    Texts are deduplicated so that heavily repeated ones do not dominate. Ids and texts with conflicting labels are
    dropped. Each column in ``extra_cols`` is aggregated to its minimum value.
    """
    unanimous_label = F.when(F.min("label") == F.max("label"), F.min("label")).alias(
        "label"
    )
    typed_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col(label).cast("int").alias("label")
    )
    doc_labels = (
        typed_labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(unanimous_label)
        .dropna()
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text"), *extra_cols
    )
    labelled = sparse_join(
        texts, F.col("doc_id"), materialize_compact(doc_labels, "labels"), "inner"
    )
    min_aggs = [F.min(column).alias(column) for column in ("doc_id", *extra_cols)]
    return (
        labelled.groupBy("text")
        .agg(unanimous_label, *min_aggs)
        .filter(F.col("label").isNotNull())
    )
