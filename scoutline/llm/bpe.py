"""Byte-pair encoding and decoding of whole texts, matching the output of the ``tokenizers`` library."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from scoutline.llm.merges import Merges
from scoutline.llm.segments import SegmentCache
from scoutline.llm.tasks import (
    list_array,
    map_texts,
    sizes_to_offsets,
    broadcast_per_worker,
    chunk_by_size,
    struct_array,
)
from scoutline.llm.tokenizer_file import PreTokenizer, byte_alphabet, read_tokenizer

_IDS_PER_CHUNK = 1 << 20


class _OffsetTable:
    """Lookup table from token id to token bytes, stored as one contiguous buffer with an offset per id."""

    def __init__(self, spec: dict):
        byte_decoder = str.maketrans(byte_alphabet(), "".join(map(chr, range(256))))
        token_to_bytes = (
            (lambda token: token.translate(byte_decoder).encode("latin-1"))
            if spec["decoder"]
            else str.encode
        )
        tokens = {
            token_id: token_to_bytes(token)
            for token, token_id in spec["model"]["vocab"].items()
        }
        tokens |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
        self._separator = b"" if spec["decoder"] else b" "

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        if tokens.null_count:
            unknown_positions = np.flatnonzero(
                tokens.is_null().to_numpy(zero_copy_only=False)
            )
            tokens = tokens.drop_null()
            offsets = offsets - np.searchsorted(unknown_positions, offsets)
        joined = pc.binary_join(list_array(tokens, offsets), self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


class _Worker:
    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self._splitter = PreTokenizer(spec)
        self._merges = Merges(spec["model"])
        self._cache = SegmentCache()
        self.decode = _OffsetTable(spec).decode

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encode_text = self._splitter.encode
        encode_piece = self._merges.encode
        return list_array(
            *self._cache.apply(
                lambda segment: encode_text(segment, encode_piece), texts
            )
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return struct_array(token_ids=ids, decoded=self.decode(ids))


class BytePairCodec:
    """Shuffle-free column functions for one tokenizer file. See ``read_tokenizer`` for supported paths.

    No special tokens are added, but any that appear in the text are encoded as their ids. Texts are never
    truncated, and null is treated as an empty string.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        self._worker = broadcast_per_worker(
            spark, _Worker, read_tokenizer(tokenizer_path)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids using the backtracking search in ``Merges.encode``."""
        worker = self._worker
        return map_texts(text, lambda texts: worker.value.encode(texts), "array<int>")

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        If the tokenizer has no decoder, the raw token strings are joined with spaces. A null list is treated as
        empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        worker = self._worker

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for chunk in chunk_by_size(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy(),
                    _IDS_PER_CHUNK,
                ):
                    yield worker.value.decode(id_lists[chunk])

        return F.arrow_udf(decode_ids, "string")(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the ``token_ids`` and their ``decoded`` text, which shows the model's actual input."""
        worker = self._worker
        return map_texts(
            text,
            lambda texts: worker.value.round_trip(texts),
            "token_ids array<int>, decoded string",
        )
