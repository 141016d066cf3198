"""Vectorized splitting and hashing of words and lines in Arrow text batches.

A word is a run of characters other than ASCII whitespace. Null texts are treated as empty.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# The same definition of a word, for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SLICE_BYTES = 1 << 20
# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    By default a text batch is tens of megabytes, and the JVM and Python each keep several copies
    outside Spark's memory accounting. The batch size does not affect results.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with these sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size)."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of integers delimited by `offsets`. Empty runs sum to 0."""
    prefix_sums = np.cumulative_sum(values, include_initial=True)
    return np.diff(prefix_sums[offsets])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`. A larger item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_texts(texts: pa.Array, limit: int = _SLICE_BYTES) -> Iterator[slice]:
    """Slice at text boundaries, so working memory scales with the longest text, not the batch."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones by applying `slice_texts` to `column`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch[column], limit)
    )


def mix_hash(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash 64-bit values with a salt, using the SplitMix64 mixing function."""
    mixed = values + np.atleast_1d(salt).astype(np.uint64) * _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def hash_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each run of values."""
    positions = ranges(np.ones_like(sizes), sizes)
    return sum_runs(mix_hash(values, positions), sizes_to_offsets(sizes))


class Words:
    """The words in a batch of texts, stored as offsets into a single UTF-8 buffer.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words `first[t]:first[t + 1]`.
    The bytes are first mapped through the `translation` table, if one is given.
    """

    def __init__(self, texts: pa.Array, translation: bytes | None = None):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Surround each text with newlines, and pad the end so 8-byte reads stay in bounds.
        joined = b"\n".join([b"", *encoded, b" " * 8])
        joined = joined.translate(translation) if translation else joined
        self.data = np.frombuffer(joined, dtype=np.uint8)
        self.text_starts = 1 + sizes_to_offsets(
            np.array([len(text) + 1 for text in encoded])
        )
        is_whitespace = (self.data == 0x20) | (self.data - np.uint8(0x09) <= 4)
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across processes."""
        return hash_spans(self.data, self.starts, self.ends)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start, end and word count of each line, including blank lines."""
        newlines = np.flatnonzero(self.data == 0x0A)
        starts, ends = newlines[:-1] + 1, newlines[1:]
        text_indices = np.searchsorted(self.text_starts, starts, "right") - 1
        return (
            text_indices,
            starts,
            ends,
            np.diff(np.searchsorted(self.starts, newlines)),
        )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span in `data`, which must end with 8 bytes of padding."""
    uint64_view = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    lengths = ends - starts
    hashes = mix_hash(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    offsets = np.repeat(starts[long_spans], extra_blocks) + 8 * ranges(
        np.ones_like(extra_blocks), extra_blocks
    )
    widths = np.minimum(np.repeat(ends[long_spans], extra_blocks) - offsets, 8)
    hashes[long_spans] = mix_hash(
        hashes[long_spans],
        hash_runs(uint64_view[offsets] & _LOW_BYTE_MASKS[widths], extra_blocks),
    )
    return hashes
