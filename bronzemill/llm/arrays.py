"""Vectorised work on Arrow batches of text, inside a task.

A batch of texts is one flat array plus offsets: text ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True at the first value and wherever a value differs from the one before."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """The slices over which the value stays the same."""
    bounds = [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
    return map(slice, bounds, bounds[1:])


def bounded_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut texts into slices of at most ``max_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return iter_run_slices(lengths_to_offsets(sizes)[:-1] // max_bytes)


def bounded_batches(
    batches: Iterable[pa.RecordBatch], name: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column ``name`` holds at most ``max_bytes`` plus one value."""
    for batch in batches:
        for rows in bounded_slices(batch[name], max_bytes):
            yield batch[rows]


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of string or binary values, and their offsets. Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, content = values.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_arrays(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """Binary values that hold arrays of ``dtype``, as one array."""
    return np.require(flatten_bytes(blobs)[0].view(dtype), requirements="A")


def read_uint64_windows(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """The eight bytes from each position, and from ``beyond`` more, as little-endian numbers.

    Zeros follow the data.
    """
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, "<u8", padded, strides=(1,))


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and each text's offsets among them.

    ASCII white space separates words, and A to Z count as a to z.
    """
    data, offsets = flatten_bytes(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(in_word & ~joined[:-1])
    lengths = np.flatnonzero(in_word & ~joined[1:]) + 1 - starts

    chunks = read_uint64_windows(np.frombuffer(data.tobytes().lower(), np.uint8))

    def chunk_hashes(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        content = chunks[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(content + bytes_left.astype(np.uint64) * GOLDEN_RATIO_64)

    hashes = chunk_hashes(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    n_more = (lengths[long] - 1) // 8
    word = np.repeat(long, n_more)
    skipped = 8 * concat_ranges(np.ones_like(long), n_more)
    np.add.at(
        hashes, word, chunk_hashes(starts[word] + skipped, lengths[word] - skipped)
    )
    return hashes, np.searchsorted(starts, offsets)
