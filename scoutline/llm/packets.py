"""Serialize integers or n-grams into binary packets. Shuffling a row for each costs several times the disk and time."""

from collections.abc import Iterator

import numpy as np
import zstandard


def pack_columns(*columns: np.ndarray) -> bytes:
    """Serialize integer columns of any lengths. Each byte plane is compressed separately to keep small values compact."""
    columns = [column.astype("<u8") for column in columns]
    shapes = [
        ((int(column.max(initial=0)).bit_length() + 7) // 8, len(column))
        for column in columns
    ]
    blocks = [np.append(len(columns), shapes).astype("<u4").tobytes()]
    for column, (width, _) in zip(columns, shapes):
        blocks += [column.view(np.uint8)[byte::8].tobytes() for byte in range(width)]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, blocks)))
    compressed = [
        compressor.compress(block) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for block in blocks
    ]
    return b"".join(compressed) + compressor.flush()


def unpack(packet: bytes) -> list[np.ndarray]:
    data = zstandard.decompress(packet)
    shapes = np.frombuffer(data, "<u4", 2 * int.from_bytes(data[:4], "little"), 4)
    columns, offset = [], 4 + shapes.nbytes
    for width, length in shapes.reshape(-1, 2).tolist():
        columns.append(np.zeros(length, "<i8"))
        for byte in range(width):
            columns[-1].view(np.uint8)[byte::8] = np.frombuffer(
                data, np.uint8, length, offset
            )
            offset += length
    return columns


def pack_ngrams(ngrams: np.ndarray, values: np.ndarray) -> bytes:
    """Serialize n-grams (one row of tokens per position) with an integer value each. Tokens are dictionary-encoded."""
    tokens, codes = np.unique(ngrams, return_inverse=True)
    return pack_columns(
        np.diff(tokens, prepend=0), values, *codes.reshape(ngrams.shape)
    )


def unpack_grams(packet: bytes) -> tuple[np.ndarray, np.ndarray]:
    token_deltas, values, *codes = unpack(packet)
    return np.cumsum(token_deltas)[np.stack(codes)], values


def assign_key_ranges(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    """Assign each 64-bit key to one of ``n_ranges`` equal-width ranges."""
    return (((keys >> 32) + 2**31) * n_ranges) >> 32


def group_by_destination(destinations: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct destination (a non-negative integer) with its indices in ascending order."""
    counts = np.bincount(destinations)
    indices = np.argsort(
        destinations.astype(np.min_scalar_type(len(counts))), kind="stable"
    )
    return zip(
        np.flatnonzero(counts).tolist(),
        np.split(indices, np.cumsum(counts[counts > 0])),
    )
