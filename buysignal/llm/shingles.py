"""Word shingle sets encoded as sorted 64-bit tokens, using a global ordering that puts rare shingles first."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from buysignal.llm.texts import (
    Words,
    iter_chunks,
    expand_segments,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
    split_words,
)

WORD_BUCKETS = 1 << 20
SHINGLE_BUCKETS = 1 << 22
SKETCH_SCHEMA = """
    id long, n_words long, n_shingles long, digest_a long, digest_b long, need long, prefix array<long>,
    depths array<tinyint>"""

# Depth of a key within its prefix. For two similar sets, the first shared key is in the smaller set's FRONT, and the
# first ``need`` shared keys are in its FRONT or MIDDLE. BACK only matters for the larger set of a pair.
FRONT, MIDDLE, BACK = range(3)

_SHINGLES_PER_COUNT = 2_000_000
_MIN_REPEATS = 3
_RANK_BITS = 10
_RANK_OF_ONE = 800
_RANKS_PER_DOUBLING = 4
_TOKENS_PER_EXTRA = 32


class ShingleSets(NamedTuple):
    """Flattened shingle sets. Set ``i`` is ``tokens[offsets[i]:offsets[i + 1]]``, sorted ascending."""

    tokens: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


class Rarity(NamedTuple):
    """Shingle frequency estimates, stored as log counts in fixed-size hash tables.

    A shingle's frequency is estimated from its word frequencies, unless its observed count is unusually high, as with
    boilerplate. A poor estimate affects search performance but not correctness.
    """

    words: np.ndarray
    shingles: np.ndarray
    total: int

    @classmethod
    def from_counts(cls, cells: np.ndarray, counts: np.ndarray) -> "Rarity":
        table = np.zeros(WORD_BUCKETS + SHINGLE_BUCKETS)
        table[cells] = counts
        words, shingles = table[:WORD_BUCKETS], table[WORD_BUCKETS:]
        shingles[shingles <= 4 * shingles.mean()] = 0
        total = int(_RANKS_PER_DOUBLING * np.log2(words.sum() + 1))
        words, shingles = (
            (_RANKS_PER_DOUBLING * np.log2(part + 1)).astype(np.uint8)
            for part in (words, shingles)
        )
        return cls(words, shingles, total)


def count_cells(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield hash bucket counts for ``Rarity``, covering all words and shingles shared by several nearby documents."""
    table = np.zeros(WORD_BUCKETS + SHINGLE_BUCKETS, np.int64)
    token_buffer = []

    def flush_shingle_counts() -> None:
        tokens, counts = np.unique(
            np.concatenate([np.zeros(0, np.uint64), *token_buffer]), return_counts=True
        )
        is_frequent = counts >= _MIN_REPEATS
        np.add.at(
            table,
            WORD_BUCKETS + _bucket_index(tokens[is_frequent], SHINGLE_BUCKETS),
            counts[is_frequent],
        )
        token_buffer.clear()

    for batch in batches:
        for texts in iter_chunks(batch["text"]):
            words = split_words(texts, lower=True)
            hashes = words.hashes()
            np.add.at(table, _bucket_index(hashes, WORD_BUCKETS), 1)
            token_buffer.append(
                _build_sets_from_words(words, hashes, width, None).tokens
            )
            if sum(map(len, token_buffer)) >= _SHINGLES_PER_COUNT:
                flush_shingle_counts()
    flush_shingle_counts()
    cells = np.flatnonzero(table)
    yield pa.record_batch({"cell": cells.astype(np.int32), "count": table[cells]})


def build_shingle_sets(texts: pa.ChunkedArray, width: int) -> ShingleSets:
    """Return the distinct shingles of each text. A non-empty text with fewer than ``width`` words has one shingle."""
    word_chunks = (
        split_words(chunk, lower=True) for chunk in iter_chunks(texts.combine_chunks())
    )
    parts = [
        _build_sets_from_words(words, words.hashes(), width, None)
        for words in word_chunks
    ]
    return ShingleSets(
        np.concatenate([part.tokens for part in parts]),
        lengths_to_offsets(np.concatenate([p.sizes for p in parts])),
    )


def sketch(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction, rarity: Rarity
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size, 128-bit digest and prefix. Prefixes of similar sets share at least ``need`` keys."""
    for batch in batches:
        row_offset = 0
        for texts in iter_chunks(batch["text"]):
            words = split_words(texts, lower=True)
            sets = _build_sets_from_words(words, words.hashes(), width, rarity)
            yield pa.record_batch(
                {
                    "id": batch["id"][row_offset : row_offset + texts.size],
                    "n_words": words.counts,
                    "n_shingles": sets.sizes,
                    "digest_a": segment_sums(sets.tokens, sets.offsets, np.uint64).view(
                        np.int64
                    ),
                    "digest_b": segment_sums(
                        splitmix64(sets.tokens), sets.offsets, np.uint64
                    ).view(np.int64),
                    "need": _extra_prefix_length(
                        required_overlap(sets.sizes, threshold)
                    ),
                    **_compute_prefixes(sets, threshold),
                }
            )
            row_offset += texts.size


def required_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum token overlap a set of each size needs to meet the similarity threshold."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def _extra_prefix_length(sizes: np.ndarray) -> np.ndarray:
    return 1 + sizes // _TOKENS_PER_EXTRA


def _compute_prefixes(
    sets: ShingleSets, threshold: Fraction
) -> dict[str, pa.ListArray]:
    """Build prefix filter keys from each set's rarest tokens: as many as a similar set can be missing, plus a margin.

    Each key includes a size class, so sets of very different sizes never share a key. A set emits keys for its own
    class and every class that could contain a larger match. It must share 2t / (1 + t) of its tokens with such a
    match, so their first shared token must be in its ``FRONT`` section (Xiao, Wang, Lin and Yu, 2008).
    """
    sizes = sets.sizes
    prefix_lengths = np.minimum(
        sizes - required_overlap(sizes, threshold) + _extra_prefix_length(sizes), sizes
    )
    min_class, max_class = (
        np.frexp(size)[1] // 2
        for size in (sizes, sizes * threshold.denominator // threshold.numerator)
    )
    set_idx, class_offset = expand_segments(max_class - min_class + 1)
    size_class = np.repeat(min_class[set_idx] + class_offset, prefix_lengths[set_idx])
    keys = (
        sets.tokens[concat_ranges(sets.offsets[set_idx], prefix_lengths[set_idx])].view(
            np.int64
        )
        ^ size_class
    )
    prefix_idx, position = expand_segments(prefix_lengths[set_idx])
    max_missing = sizes - required_overlap(sizes, 2 * threshold / (1 + threshold))
    depths = (position > max_missing[set_idx][prefix_idx]).astype(np.int8) + (
        position >= (max_missing + _extra_prefix_length(sizes))[set_idx][prefix_idx]
    )
    offsets = lengths_to_offsets(prefix_lengths * (max_class - min_class + 1)).astype(
        np.int32
    )
    return {
        "prefix": pa.ListArray.from_arrays(offsets, keys),
        "depths": pa.ListArray.from_arrays(offsets, depths),
    }


def _bucket_index(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes & np.uint64(n_buckets - 1)).view(np.int64)


def _build_sets_from_words(
    words: Words, hashes: np.ndarray, width: int, rarity: Rarity | None
) -> ShingleSets:
    word_counts = words.counts
    n_shingles = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    # Zero-pad between texts so that a short text still produces one full-width shingle.
    padding = width - 1
    positions = np.arange(len(hashes)) + words.owners * padding
    starts = concat_ranges(
        words.offsets[:-1] + np.arange(len(word_counts)) * padding, n_shingles
    )
    n_windows = len(hashes) + len(word_counts) * padding
    padded_hashes = np.zeros(n_windows + padding, np.uint64)
    padded_hashes[positions] = hashes
    tokens = padded_hashes[:n_windows].copy()
    for step in range(1, width):
        tokens ^= tokens >> np.uint64(29)
        tokens *= np.uint64(0x9E3779B97F4A7C15)
        tokens += padded_hashes[step : step + n_windows]
    tokens = splitmix64(tokens[starts])

    if rarity is not None:
        log_probs = np.zeros(n_windows + padding, np.int32)
        log_probs[positions] = (
            rarity.words[_bucket_index(hashes, WORD_BUCKETS)].astype(np.int32)
            - rarity.total
        )
        expected = (
            sum(log_probs[step : step + n_windows] for step in range(width))[starts]
            + rarity.total
        )
        observed = rarity.shingles[_bucket_index(tokens, SHINGLE_BUCKETS)]
        ranks = (
            np.where(observed > 0, np.maximum(observed, expected), expected)
            + _RANK_OF_ONE
        )
        ranks = np.clip(ranks, 0, 2**_RANK_BITS - 1).astype(np.uint64)
        tokens = ranks << np.uint64(64 - _RANK_BITS) | tokens >> np.uint64(_RANK_BITS)

    offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        tokens[start:end].sort()
    is_first = run_start_mask(tokens)
    is_first[offsets[:-1][n_shingles > 0]] = True
    return ShingleSets(
        tokens[is_first], lengths_to_offsets(segment_sums(is_first, offsets))
    )
