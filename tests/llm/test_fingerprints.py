import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoutline.llm.fingerprints import BottomKSketcher, from_hex, to_hex
from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    random_text,
    shingles,
    with_clashing_columns,
)
from tests.support.compare import assert_rows


def compute_estimates(spark, sketcher, pairs):
    pairs_df = spark.createDataFrame(
        pa.table([range(len(pairs)), *map(list, zip(*pairs))], ["n", "left", "right"])
    )
    sketches = pairs_df.select(
        "n",
        sketcher.sketch("left").alias("left"),
        sketcher.sketch("right").alias("right"),
    )
    left, right = F.col("left"), F.col("right")
    columns = (
        sketcher.resemblance(left, right),
        sketcher.containment(left, right),
        sketcher.distinct_shingles(left),
    )
    return np.array(sorted(sketches.select("n", *columns).collect()), float)[:, 1:]


def compute_exact_values(pairs, shingle_words):
    shingle_pairs = [
        (shingles(left, shingle_words), shingles(right, shingle_words))
        for left, right in pairs
    ]
    metrics = [
        (
            len(a & b) / len(a | b) if a | b else 1,
            len(a & b) / len(a) if a else 1,
            len(a),
        )
        for a, b in shingle_pairs
    ]
    return np.array(metrics)


def make_number_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_estimates_are_exact_for_small_texts(small_batches):
    pairs = list(
        product(
            [*EDGE_CASE_TEXTS, "A", make_number_text(0, 30), make_number_text(10, 50)],
            repeat=2,
        )
    )
    assert compute_estimates(small_batches, BottomKSketcher(), pairs) == pytest.approx(
        compute_exact_values(pairs, 5)
    )


def test_estimates_for_large_texts_are_unbiased_and_within_error_bounds(spark):
    pairs = [
        (make_number_text(n, n + 2000), make_number_text(n + 500, n + 3500))
        for n in range(0, 400_000, 4000)
    ]
    ratios = compute_estimates(spark, BottomKSketcher(), pairs) / compute_exact_values(
        pairs, 5
    )
    assert ratios.mean(axis=0) == pytest.approx([1, 1, 1], abs=0.03)
    assert ratios.std(axis=0).max() < 0.12


def test_long_texts_are_not_truncated_and_containment_is_undefined_for_tiny_subset(
    spark,
):
    pairs = [
        (LONG_TEXTS[0], LONG_TEXTS[0]),
        (make_number_text(0, 60_000), make_number_text(0, 120_000)),
        ("w1", LONG_TEXTS[0]),
    ]
    identical, extended, tiny = compute_estimates(spark, BottomKSketcher(), pairs)
    assert (
        identical[0] == 1
        and extended[0] == pytest.approx(0.5, abs=0.15)
        and extended[1] == 1
        and np.isnan(tiny[1])
    )


def test_merged_sketches_match_sketch_of_combined_text(cluster):
    rng = random.Random(1)
    sketcher = BottomKSketcher(k=16, shingle_words=1)
    groups = {
        "hot": [random_text(rng, 9) for _ in range(200)] * 2,
        None: ["a b", "b c"],
        "silent": [None, ""],
    }
    docs = make_dataframe(
        cluster,
        "documents",
        [(0, text, lang) for lang, texts in groups.items() for text in texts],
    )
    sketched_df = with_clashing_columns(docs, "hash", "rank").withColumn(
        "sketch", sketcher.sketch("text")
    )
    combined_df = make_dataframe(
        cluster,
        "documents",
        [(0, " ".join(filter(None, texts)), lang) for lang, texts in groups.items()],
    )
    assert_rows(
        sketcher.merge_groups(sketched_df, ["lang"]),
        combined_df.select("lang", sketcher.sketch("text")).collect(),
    )
    first, second, union = (
        sketcher.sketch(F.lit(make_number_text(*bounds)))
        for bounds in [(0, 40), (30, 90), (0, 90)]
    )
    assert cluster.range(1).select(sketcher.merge(first, second) == union).first()[0]


def test_sketch_round_trips_through_hex_and_nulls_propagate(spark):
    sketcher = BottomKSketcher()
    sketch = F.col("sketch")
    null_sketch = F.lit(None).cast("array<bigint>")
    sketches = documents(spark, EDGE_CASE_TEXTS + LONG_TEXTS).select(
        sketcher.sketch("text").alias("sketch")
    )
    null_estimates = [
        sketcher.resemblance(sketch, null_sketch),
        sketcher.containment(sketch, null_sketch),
    ]
    null_estimates.append(sketcher.distinct_shingles(null_sketch))
    assert_rows(
        sketches.select(from_hex(to_hex(sketch)) == sketch, *null_estimates).distinct(),
        [(True, None, None, None)],
    )
    assert documents(spark, []).select(sketcher.sketch("text")).collect() == []
