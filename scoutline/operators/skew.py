"""Helpers for balancing partitions and reducing shuffles, including when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of 64-bit words in a 4 MB bitmap.
BITMAP_WORDS = 1 << 19


def repartition_for_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Spread small but compute-heavy rows across all partitions and cores; Spark would pack them into few tasks."""
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *partition_cols)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint to one side of a join between two growing tables, so that neither is broadcast.

    Spark estimates size from compressed files and assumes default sizes for maps and strings, so it could collect
    and broadcast a table that is many times the broadcast threshold once in memory.
    """
    return df.hint("merge")


def skew_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose hot keys can always be split by adaptive query execution.

    Spark splits a skewed partition only if both sides come directly from a shuffle, which is not the case
    when one side was just aggregated by the join keys. Also joining on a hash of the keys forces a shuffle
    on each side. Spark still broadcasts a side whose runtime size is small.
    """
    key_hash = F.xxhash64(*join_keys)
    hashed_left = left.withColumn("key_hash", key_hash)
    hashed_right = right.withColumn("key_hash", key_hash)
    return hashed_left.join(hashed_right, ["key_hash", *join_keys], how).drop(
        "key_hash"
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, *join_keys: str) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``keys_df``, using a left semi join."""
    return skew_join(
        df, keys_df.select(*join_keys).distinct(), join_keys, "left_semi"
    ).select(df.columns)


def flag_possible_matches(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col`` to mark rows whose key may appear in ``keys_df``, without shuffling ``df``.

    As with a Bloom filter, there may be a few false positives but no false negatives. The keys in ``keys_df`` are
    hashed into a bitmap of at most ``BITMAP_WORDS`` rows, which is safe to broadcast regardless of the number
    of keys. The key columns must have the same types on both sides.
    """
    key_hash_sql = f"xxhash64({', '.join(join_keys)})"
    word_col = f"{flag_col}_word"
    bits_col = f"{flag_col}_bits"
    word_index = F.expr(f"pmod(shiftright({key_hash_sql}, 6), {BITMAP_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int({key_hash_sql} & 63))")
    bitmap = keys_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    joined = df.withColumn(word_col, word_index).join(
        F.broadcast(bitmap), word_col, "left"
    )
    return joined.withColumn(
        flag_col, F.coalesce(F.col(bits_col).bitwiseAND(bit_mask), F.lit(0)) != 0
    ).drop(word_col, bits_col)
