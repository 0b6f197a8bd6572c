"""Score a corpus against a sharded n-gram model that need not fit on one machine (Brants et al., 2007).

A shard holds one or more model buckets. Each chunk of texts sends one compressed packet of n-grams to each shard,
which returns a sum per text. Only highest-order n-grams are shuffled, since their bucket also holds the lower orders.
Hot shards are replicated, one replica per lane, so frequent words and passages do not skew work onto one task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.llm.corpus import text_digest, sanitize_text
from scoutline.llm.joins import materialize_compact
from scoutline.llm.kneser_ney import (
    GRAMS_PER_SHARD,
    KneserNeyModel,
    BucketLayout,
    Smoothing,
    Weights,
)
from scoutline.llm.ngrams import extract_ngrams
from scoutline.llm.packets import (
    group_by_destination,
    pack_columns,
    pack_ngrams,
    unpack,
    unpack_grams,
)
from scoutline.llm.tasks import iter_batch_chunks, list_array, struct_array
from scoutline.llm.words import offsets_to_row_indices, mix64

WORDS_PER_LANE = 4_000_000
# When there are many lanes, the texts are scanned in several passes so only one pass's packets are on disk at a time.
# Once MOST_PASSES is reached, each pass handles more lanes instead.
LANES_PER_PASS = 16
MOST_PASSES = 6

_TEXT_SCHEMA = "digest binary, n_words bigint"
_TEXTS_SCHEMA = f"texts array<struct<{_TEXT_SCHEMA}>>"
_LANE_KEY = ["shard", "lane"]


@dataclass(frozen=True)
class _ShardRouter:
    """Holds the model metadata a task needs to route requests to shards or serve them."""

    layout: BucketLayout
    smoothing: Smoothing
    shards: int

    def _grams(
        self, texts: pa.Array
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the n-grams, the offset of each text and the shard of each n-gram."""
        token_columns, offsets = extract_ngrams(
            texts, self.layout.order, marks_stutter=True
        )
        return (
            token_columns,
            offsets,
            (np.arange(self.layout.buckets) % self.shards)[
                self.layout.bucket_of(token_columns)
            ],
        )

    def loads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(self.shards, np.int64)
        for chunk in iter_batch_chunks(batches):
            loads += np.bincount(self._grams(chunk["text"])[2], minlength=self.shards)
        yield pa.record_batch({"shard": np.arange(self.shards), "load": loads})

    def questions(
        self, batches: Iterator[pa.RecordBatch], lane_counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield each chunk's shard requests. One request per chunk also carries the text digests and word counts.

        The value packed with each n-gram is the delta-encoded row index of its text.
        Shards with no lanes are handled in another pass.
        """
        for chunk_id, chunk in enumerate(
            iter_batch_chunks(batches), TaskContext.get().partitionId() << 32
        ):
            token_columns, offsets, shards = self._grams(chunk["text"])
            selected = np.flatnonzero((lane_counts > 0)[shards])
            if not len(selected):
                continue
            ngrams, rows = np.stack(
                [tokens[selected] for tokens in token_columns]
            ), offsets_to_row_indices(np.searchsorted(selected, offsets))
            packets = {
                shard: pack_ngrams(
                    ngrams[:, indices], np.diff(rows[indices], prepend=0)
                )
                for shard, indices in group_by_destination(shards[selected])
            }
            shards = np.array(list(packets))
            texts = struct_array(digest=chunk["digest"], n_words=np.diff(offsets) - 1)
            chunk_hash = int(mix64(np.array([chunk_id]))[0] >> np.uint64(1))
            yield pa.record_batch(
                {
                    "shard": shards,
                    "lane": chunk_hash % lane_counts[shards],
                    "chunk": np.full(len(shards), chunk_id),
                    "grams": list(packets.values()),
                    "texts": list_array(
                        texts,
                        (np.arange(len(shards) + 1) > chunk_hash % len(shards))
                        * len(texts),
                    ),
                }
            )

    def answers(self, requests: pa.Table, replica: pa.Table) -> pa.Table:
        """For each request, return the row indices of its texts and the sum of n-gram weights per text."""
        replica = replica.sort_by("part")
        buckets = (
            replica["packet"].take(indices).to_pylist()
            for _, indices in group_by_destination(replica["bucket"].to_numpy())
        )
        weights = Weights.union(
            [self.smoothing.weights(self.layout, packets) for packets in buckets]
        )
        packed_rows, packed_sums = [], []
        for packet in requests["grams"]:
            ngrams, row_deltas = unpack_grams(packet.as_py())
            sums = np.bincount(np.cumsum(row_deltas), weights.of(ngrams))
            packed_rows.append(pack_columns(np.diff(np.flatnonzero(sums), prepend=0)))
            packed_sums.append(sums[sums != 0].astype("<f4").tobytes())
        passthrough = {name: requests[name] for name in ("chunk", "shard", "texts")}
        return pa.table(
            passthrough
            | {
                "rows": pa.array(packed_rows, pa.binary()),
                "sums": pa.array(packed_sums, pa.binary()),
            }
        )


def _sum_shard_responses(answers: pa.Table) -> pa.Table:
    """Aggregate a chunk's shard responses from one pass into a single row of texts and their summed weights."""
    answers = answers.sort_by("shard")
    texts = answers["texts"].combine_chunks().flatten()
    rows = np.concatenate(
        [np.cumsum(*unpack(row_deltas)) for row_deltas in answers["rows"].to_pylist()]
    )
    sums = np.bincount(
        rows, np.frombuffer(b"".join(answers["sums"].to_pylist()), "<f4"), len(texts)
    )
    return pa.table(
        {
            "texts": list_array(texts, np.array([0, len(texts)])),
            "weights": [sums.astype(float)],
        }
    )


def _query_shards(
    texts: DataFrame,
    model_parts: DataFrame,
    router: _ShardRouter,
    lane_counts: np.ndarray,
) -> DataFrame:
    """Return each chunk's ``texts`` and their ``weights``, summed over the shards with a nonzero lane count."""
    # Sort so that a retried task builds the same chunks and its packets match those already shuffled.
    requests = texts.sortWithinPartitions("digest").mapInArrow(
        lambda batches: router.questions(batches, lane_counts),
        f"shard bigint, lane bigint, chunk bigint, grams binary, {_TEXTS_SCHEMA}",
    )
    model_parts = model_parts.withColumn("shard", F.col("bucket") % router.shards)
    model_parts = model_parts.withColumn(
        "lanes", F.get(F.lit(lane_counts), F.col("shard").cast("int"))
    ).filter("lanes > 0")
    replicas = model_parts.selectExpr(
        "shard", "explode(sequence(0L, lanes - 1)) AS lane", "bucket", "part", "packet"
    )
    responses = (
        requests.groupBy(_LANE_KEY)
        .cogroup(replicas.groupBy(_LANE_KEY))
        .applyInArrow(
            lambda lane_requests, replica: router.answers(lane_requests, replica),
            f"chunk bigint, shard bigint, {_TEXTS_SCHEMA}, rows binary, sums binary",
        )
    )
    return materialize_compact(
        responses.groupBy("chunk").applyInArrow(
            _sum_shard_responses, f"{_TEXTS_SCHEMA}, weights array<double>"
        ),
        "answers",
    )


def _sum_text_weights(pass_results: list[DataFrame]) -> DataFrame:
    """Return the total ``weight`` of each distinct text across all passes.

    Identical chunks from different passes are merged before being exploded, so a text produces one row rather than
    one per pass. The result is the same if the passes chunk the texts differently.
    """
    pass_cols = [f"pass_{pass_id}" for pass_id in range(len(pass_results))]
    chunks = (
        df.withColumnRenamed("weights", name)
        for df, name in zip(pass_results, pass_cols)
    )
    chunks = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), chunks)
    merged = chunks.groupBy("texts").agg(
        *(F.coalesce(F.first(name, True), F.array()).alias(name) for name in pass_cols)
    )
    texts = merged.select(F.inline(F.arrays_zip("texts", *pass_cols))).select(
        "texts.*", *pass_cols
    )
    return texts.groupBy("digest", "n_words").agg(
        sum(F.zeroifnull(F.max(name)) for name in pass_cols).alias("weight")
    )


def perplexities(
    docs: DataFrame,
    model: KneserNeyModel,
    grams_per_shard: int = GRAMS_PER_SHARD,
    words_per_lane: int = WORDS_PER_LANE,
) -> DataFrame:
    """Compute ``n_words`` and ``perplexity`` for each distinct ``text``, keyed by ``digest``.

    The end of a text counts as an extra token. Null texts and texts without words get a null perplexity.
    The two size parameters affect only partitioning, and a shard is never smaller than one model bucket.
    """
    n_shards = min(
        max(1, math.ceil(model.size / grams_per_shard)), model.layout.buckets
    )
    router = _ShardRouter(model.layout, model.smoothing, n_shards)
    texts = docs.select(
        text_digest("text").alias("digest"), sanitize_text("text").alias("text")
    )

    loads = (
        texts.select("text")
        .mapInArrow(router.loads, "shard bigint, load bigint")
        .groupBy("shard")
        .sum("load")
    )
    lane_counts = np.ones(n_shards, np.int64)
    for shard, load in loads.collect():
        lane_counts[shard] = max(1, math.ceil(load / words_per_lane))

    n_passes = min(math.ceil(lane_counts.sum() / LANES_PER_PASS), MOST_PASSES, n_shards)
    pass_by_shard = np.arange(n_shards) % n_passes
    pass_results = [
        _query_shards(
            texts, model.parts, router, lane_counts * (pass_by_shard == pass_id)
        )
        for pass_id in range(n_passes)
    ]

    n_tokens = F.col("n_words") + 1
    log_probability = math.log(model.smoothing.unseen) * n_tokens + F.col("weight")
    perplexity = F.when(F.col("n_words") > 0, F.exp(-log_probability / n_tokens)).alias(
        "perplexity"
    )
    return materialize_compact(
        _sum_text_weights(pass_results).select("digest", "n_words", perplexity),
        "perplexities",
    )
