"""ORC storage for a tokenised corpus, sorted by document id.

``tokens/`` has one row per document and one file per shard, range-partitioned by id. ORC run-length encodes
integers and stores them in stripes, which tasks read in parallel. Every stripe has a row index with min/max
statistics per column and a Bloom filter on ``doc_id``, so lookups skip stripes and row groups that cannot match.
``shards/`` holds the global token offset of each shard. It is written last and marks the store as complete.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scoutline.llm.corpus import sanitize_text
from scoutline.llm.segments import SegmentCache
from scoutline.llm.tasks import (
    CHUNK_BYTES,
    iter_batch_chunks,
    list_array,
    broadcast_per_worker,
)
from scoutline.llm.tokenizer_file import PreTokenizer, read_tokenizer

_TOKENS_SCHEMA = "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, token_ids array<int>"
_SHARDS_SCHEMA = "shard int, n_docs bigint, shard_tokens bigint, shard_start bigint"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings.

    ``stripe_bytes`` sets the granularity of parallel reads. ``rows_per_index_entry`` (at least 1000) sets the
    granularity of data skipping.
    """

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "COMPRESSION",
            "orc.stripe.size": self.stripe_bytes,
            # Each row is a whole document, so a few rows can fill a stripe.
            "orc.rows.between.memory.checks": 100,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


class _Worker:
    """Encodes text with the ``tokenizers`` library, caching the result for each distinct word."""

    def __init__(self, tokenizer_json: str):
        self._splitter = PreTokenizer(json.loads(tokenizer_json))
        self._cache = SegmentCache()
        self._model = Tokenizer.from_str(tokenizer_json).model

    def _encode_piece(self, piece: str) -> list[int]:
        return [token.id for token in self._model.tokenize(piece)]

    def shard_rows(
        self, batches: Iterator[pa.RecordBatch], end_id: int
    ) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        for docs in iter_batch_chunks(batches, CHUNK_BYTES):
            ids, raw_offsets = self._cache.apply(
                lambda text: self._splitter.encode(text, self._encode_piece),
                docs["text"],
            )
            ids = np.insert(ids, raw_offsets[1:], end_id)
            offsets = raw_offsets + np.arange(len(raw_offsets))
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "shard": np.full(len(docs), shard_id, np.int32),
                    "shard_offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes a tokenised corpus in the directory ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        shards: int | None = None,
        layout: OrcLayout = OrcLayout(),
    ) -> "TokenStore":
        """Encode the full ``text`` of every row, append ``end_id``, and write a new store.

        Writes at most ``shards`` token files (default: ``spark.sql.shuffle.partitions``). A null or empty text is
        stored as just ``end_id``. Null ids sort first. Rows with duplicate ids are all kept, in an order that
        depends only on their texts. Other columns are ignored, and empty input produces an empty store.
        """
        store = cls(docs.sparkSession, path)
        worker = broadcast_per_worker(
            store.spark, _Worker, read_tokenizer(tokenizer_path)
        )
        texts = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
        )
        sort_keys = ["doc_id", "text_hash"]
        shards = shards or int(store.spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned = texts.withColumn(
            "text_hash", F.xxhash64("text")
        ).repartitionByRange(shards, *sort_keys)
        sorted_texts = partitioned.sortWithinPartitions(*sort_keys).drop("text_hash")
        token_rows = sorted_texts.mapInArrow(
            lambda batches: worker.value.shard_rows(batches, end_id), _TOKENS_SCHEMA
        )
        token_rows.write.options(**layout.options()).orc(f"{path}/tokens")

        agg_exprs = F.count("*").alias("n_docs"), F.sum("n_tokens").alias(
            "shard_tokens"
        )
        shard_sizes = store._rows().groupBy("shard").agg(*agg_exprs)
        shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
            "shard_tokens"
        )
        shard_sizes.withColumn("shard_start", shard_start).write.orc(f"{path}/shards")
        return store

    def shards(self) -> DataFrame:
        """Return one row per shard file: ``shard``, ``n_docs``, ``shard_tokens`` and the offset ``shard_start``."""
        return self.spark.read.schema(_SHARDS_SCHEMA).orc(f"{self.path}/shards")

    def documents(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for all documents, or only for ``doc_ids``.

        ``start`` is the document's global token offset. Filters on ``doc_id`` are pushed down to the ORC indexes.
        """
        token_rows = self._rows()
        return self._placed(
            token_rows
            if doc_ids is None
            else token_rows.filter(F.col("doc_id").isin(list(doc_ids)))
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the documents that overlap the global token range ``[start, stop)``, clipped to that range."""
        overlapping_shards = self.shards().filter(
            f"shard_start < {stop:d} AND shard_start + shard_tokens > {start:d}"
        )
        min_shard, max_shard = overlapping_shards.agg(
            F.min("shard"), F.max("shard")
        ).first()
        docs = self._placed(
            self._rows().filter(F.col("shard").between(min_shard, max_shard))
        )
        begin = F.greatest("start", F.lit(start))
        end = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
        ids = F.slice(
            "token_ids",
            (begin - F.col("start") + 1).cast("int"),
            (end - begin).cast("int"),
        )
        return docs.filter(begin < end).select(
            "doc_id",
            begin.alias("start"),
            (end - begin).alias("n_tokens"),
            ids.alias("token_ids"),
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).orc(f"{self.path}/tokens")

    def _placed(self, token_rows: DataFrame) -> DataFrame:
        joined = token_rows.join(F.broadcast(self.shards()), "shard")
        return joined.selectExpr(
            "doc_id", "shard_start + shard_offset AS start", "n_tokens", "token_ids"
        )
