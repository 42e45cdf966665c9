"""Vectorised utilities for processing Arrow string columns as flat NumPy byte and word arrays within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWER = bytes(range(256)).lower()
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Texts(NamedTuple):
    """UTF-8 texts in a contiguous buffer, where text ``i`` is ``raw[offsets[i]:offsets[i + 1]]``."""

    raw: bytes
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def flags(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_set``."""
        lookup_table = np.zeros(256, bool)
        lookup_table[list(byte_set)] = True
        return np.frombuffer(self.raw.translate(lookup_table.tobytes()), bool)

    def tally(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        return segment_sums(self.flags(byte_set), self.offsets)


class Words(NamedTuple):
    """Tokenised texts, where text ``i`` contains the words in the range ``offsets[i]:offsets[i + 1]``."""

    spelled: Texts
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.spelled.offsets)

    def strings(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.spelled.offsets),
            pa.py_buffer(self.spelled.raw),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.spelled.size, buffers)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words, assigning a unique integer code to each distinct word."""
        return self.strings().dictionary_encode().indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word that is deterministic across tasks."""
        starts = self.spelled.offsets[:-1]
        lengths = self.lengths
        windows = load_uint64_windows(self.spelled.raw)
        hashes = splitmix64(
            windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        segment_ids, block_indices = expand_segments(extra_blocks)
        word_ids = long_words[segment_ids]
        byte_offsets = 8 * (block_indices + 1)
        blocks = (
            windows[starts[word_ids] + byte_offsets]
            & _LOW_BYTES[np.minimum(lengths[word_ids] - byte_offsets, 8)]
        )
        hashes[long_words] += segment_sums(
            splitmix64(splitmix64(blocks) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(extra_blocks),
            np.uint64,
        )
        return splitmix64(hashes)


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Yield whole texts in chunks of up to ``max_bytes``. A longer text gets its own chunk; nulls become empty."""
    binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    start = 0
    while start < len(binary):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield Texts(
            data[offsets[start] : offsets[end]].to_pybytes(),
            offsets[start : end + 1] - offsets[start],
        )
        start = end


def split_words(
    texts: Texts, separators: bytes = WHITESPACE, lower: bool = False
) -> Words:
    """Split texts into non-empty words on the separator bytes, lower-casing A-Z if ``lower`` is set."""
    is_word_byte = ~texts.flags(separators)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    word_bytes = texts.raw.translate(_LOWER if lower else None, separators)
    return Words(
        Texts(word_bytes, lengths_to_offsets(ends - starts + 1)),
        np.searchsorted(starts, texts.offsets),
    )


def load_uint64_windows(raw: bytes) -> np.ndarray:
    """Read the 8-byte window at every byte offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray((len(raw) + 1,), "<u8", raw + bytes(8), strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment lengths into each element's segment id and position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or zero for an empty segment."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def segment_maxima(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the maximum of each segment, or zero for an empty segment."""
    maxima = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    maxima[non_empty] = np.maximum.reduceat(values, offsets[:-1][non_empty])
    return maxima


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def merge_spans(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row, returning them sorted by row id and start."""
    order = np.lexsort((starts, row_ids))
    row_ids = row_ids[order]
    starts = starts[order]
    ends = ends[order]
    # Shift each row's spans into a disjoint range so that a single cumulative maximum works across all rows.
    shift = np.cumsum(run_start_mask(row_ids)) * (int(ends.max(initial=0)) + 1)
    max_ends = np.maximum.accumulate(ends + shift)
    is_new_span = np.ones(len(row_ids), bool)
    is_new_span[1:] = (starts + shift)[1:] > max_ends[:-1]
    return (
        row_ids[is_new_span],
        starts[is_new_span],
        (max_ends - shift)[np.roll(is_new_span, -1)],
    )


def build_list_array(
    row_ids: np.ndarray, values: pa.Array, num_rows: int
) -> pa.ListArray:
    """Group values into ``num_rows`` lists, one per row. The input must be sorted by row id."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(num_rows + 1)).astype(np.int32), values
    )


def build_span_list_array(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group spans into ``num_rows`` lists of (start, end) structs, one per row."""
    return build_list_array(
        row_ids, pa.StructArray.from_arrays([starts, ends], ["start", "end"]), num_rows
    )
