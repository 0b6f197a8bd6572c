"""Helpers for Python code in Spark tasks: size-bounded chunking of Arrow batches and per-worker cached state."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from scoutline.llm.corpus import sanitize_text

# Intermediate arrays use about 30x the memory of the text. Larger chunks only help when they reduce shuffle size.
CHUNK_BYTES = 1 << 20
COUNTING_CHUNK_BYTES = 4 << 20
CHUNK_ROWS = 4096


class _DeferredCall:
    """A function call that is evaluated on unpickling and replaced by its result."""

    def __init__(self, func: Callable, *args: Any):
        self._call = func, args

    def __reduce__(self) -> tuple:
        return self._call


def broadcast_per_worker(
    spark: SparkSession, factory: Callable, *args: Any
) -> Broadcast:
    """Return a broadcast of ``factory(*args)``, evaluated once per Python worker and reused across tasks."""
    return spark.sparkContext.broadcast(
        _DeferredCall(pickle.loads, cloudpickle.dumps(_DeferredCall(factory, *args)))
    )


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of at most ``CHUNK_ROWS`` rows and ``max_size`` total size. An oversized row gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def _iter_text_chunks(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of ``texts``. After each one, release the memory that Arrow's allocator would retain."""
    for row_slice in chunk_by_size(pc.binary_length(texts).to_numpy(), max_bytes):
        yield row_slice
        pa.default_memory_pool().release_unused()


def iter_batch_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = COUNTING_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in _iter_text_chunks(batch["text"], max_bytes):
            yield batch[row_slice]


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows by their integer keys. Much cheaper than a grouped map for many small groups."""

    def iter_group_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch[start:stop]

    for _, group in groupby(iter_group_slices(), key=lambda item: item[0]):
        yield pa.concat_batches([rows for _, rows in group])


def _map_chunks(
    texts: pa.Array, func: Callable[[pa.Array], pa.Array]
) -> Iterator[pa.Array]:
    return (
        func(texts[row_slice].cast(pa.string()))
        for row_slice in _iter_text_chunks(texts, CHUNK_BYTES)
    )


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column in chunks. It must return one value per text and never receives nulls."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from _map_chunks(texts, func)

    return F.arrow_udf(map_batches, return_type)(sanitize_text(text))


def summarise_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Like ``map_texts``, for small results. The UDF returns whole batches, so several columns can share a worker."""

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(_map_chunks(texts, func)))

    return F.arrow_udf(map_batch, return_type)(sanitize_text(text))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive parts to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of a numeric list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes (zero-copy) and the offsets of an array of non-null strings."""
    strings = strings.cast(pa.binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets. This is the inverse of ``flatten_strings``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
