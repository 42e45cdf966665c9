"""Quality rules that reject repetitive texts, using a word-level suffix array of each text.

Adjacent suffixes with a common prefix indicate a repeated passage. The longest common prefix (LCP) at each word
gives the maximal repeats, of any length and at any distance. The union of their spans is the repeated content.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from buysignal.llm.frames import column, make_text_udf, with_struct_fields
from buysignal.llm.texts import (
    WHITESPACE,
    Texts,
    Words,
    distinct,
    expand_segments,
    run_start_mask,
    segment_maxima,
    segment_sums,
    build_span_list_array,
    split_words,
    merge_spans,
)

SYMBOLS = b"#*$%&|<>"

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_COMPARISON_BATCH_SIZE = 1 << 21
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_covered_words long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the base rule (first three) and the maximal-repeat rule (last three). Lengths are in words."""

    min_words: int = 20
    window: int = 8
    max_window_percent: int = 30
    min_repeat: int = 4
    max_covered_percent: int = 40
    max_longest_repeat: int = 200


def apply_quality_rules(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    *,
    text: str = "text"
) -> DataFrame:
    """Add quality metrics for each text, plus the ``base_failed`` and ``kept`` flags.

    Words are split on ASCII whitespace, and occurrences of a repeat may overlap. The metrics are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a repeated n-gram of ``window`` words, including its first occurrence;
    - ``repeat_spans`` and ``n_covered_words``: the word ranges covered by repeats of at least ``min_repeat`` words;
    - ``longest_repeat``: the length of the longest passage that occurs at least twice.

    Null or empty text has all-zero metrics and fails the minimum length check. A value equal to a threshold passes.
    Rows are evaluated independently, so duplicate rows get the same result and no shuffle is needed.
    """
    metrics_df = with_struct_fields(
        docs,
        make_text_udf(partial(_compute_metrics, limits=limits), _METRICS_SCHEMA)(
            column(text)
        ),
    )
    n_words = col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_window_percent * n_words
    )
    exceeds_coverage = (
        100 * col("n_covered_words") > limits.max_covered_percent * n_words
    )
    exceeds_repeat_length = col("longest_repeat") > limits.max_longest_repeat
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | exceeds_coverage | exceeds_repeat_length),
        }
    )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique.

    Each iteration sorts only the suffixes that are still tied, a set that shrinks quickly for typical prose.
    """
    order = np.argsort(symbols)
    rank = np.empty_like(order)
    active_indices = np.arange(len(order))
    keys = symbols[order]
    prefix_length = 1
    while len(active_indices):
        is_run_start = run_start_mask(keys)
        rank[order[active_indices]] = np.maximum.accumulate(
            np.where(is_run_start, active_indices, 0)
        )
        active_indices = active_indices[~(is_run_start & np.roll(is_run_start, -1))]
        tied_suffixes = order[active_indices]
        keys = rank[tied_suffixes] * len(order) + rank[tied_suffixes + prefix_length]
        key_order = np.argsort(keys)
        order[active_indices], keys, prefix_length = (
            tied_suffixes[key_order],
            keys[key_order],
            2 * prefix_length,
        )
    return order


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position."""
    order = suffix_array(symbols)
    positions = np.arange(len(symbols))
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    # Only left-maximal repeats need an LCP computation. All others are their suffixes and share their end positions.
    left_maximal = np.flatnonzero(
        (symbols == symbols[predecessors])
        & (symbols[positions - 1] != symbols[predecessors - 1])
    )
    ends = positions.copy()
    ends[left_maximal] += _common_prefix_lengths(
        symbols, left_maximal, predecessors[left_maximal]
    )
    lcp = (np.maximum.accumulate(ends) - positions)[order]
    repeat_lengths = np.empty_like(order)
    repeat_lengths[order] = np.maximum(lcp, np.roll(lcp, -1))
    return repeat_lengths


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths, active_pairs, stride = (
        np.ones(len(left), np.int64),
        np.arange(len(left)),
        1,
    )
    while len(active_pairs):
        offsets = lengths[active_pairs, None] + np.arange(stride)
        left_symbols, right_symbols = (
            symbols.take(starts[active_pairs, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        prefix_matches = np.logical_and.accumulate(
            left_symbols == right_symbols, axis=1
        )
        lengths[active_pairs] += prefix_matches.sum(axis=1)
        active_pairs = active_pairs[prefix_matches[:, -1]]
        stride = max(
            1, min(2 * stride, _COMPARISON_BATCH_SIZE // max(1, len(active_pairs)))
        )
    return lengths


def _longest_repeats_per_text(words: Words) -> np.ndarray:
    """Run ``longest_repeats`` on a whole chunk at once, giving each text a disjoint alphabet and its own sentinel."""
    codes = words.codes()
    text_indices = words.owners
    n_texts = len(words.counts)
    alphabet_size = int(codes.max(initial=0)) + 2
    positions = np.arange(len(codes)) + text_indices
    symbols = np.repeat(np.arange(n_texts) * alphabet_size, words.counts + 1)
    symbols[positions] += codes + 1
    return longest_repeats(symbols)[positions]


def _count_duplicate_lines(texts: Texts) -> np.ndarray:
    lines = split_words(texts, b"\n")
    has_word = lines.spelled.tally(WHITESPACE) < lines.lengths
    text_indices = lines.owners[has_word]
    key_stride = len(has_word) + 1
    deduped_text_indices = (
        distinct(text_indices * key_stride + lines.codes()[has_word]) // key_stride
    )
    return np.bincount(text_indices, minlength=texts.size) - np.bincount(
        deduped_text_indices, minlength=texts.size
    )


def _compute_metrics(texts: Texts, limits: QualityThresholds) -> dict[str, pa.Array]:
    words = split_words(texts)
    repeat_lengths = _longest_repeats_per_text(words)
    text_indices, positions = expand_segments(words.counts)

    def compute_coverage(min_length: int) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        matches = np.flatnonzero(repeat_lengths >= min_length)
        span_text_indices, starts, ends = spans = merge_spans(
            text_indices[matches],
            positions[matches],
            positions[matches] + repeat_lengths[matches],
        )
        return spans, segment_sums(
            ends - starts, np.searchsorted(span_text_indices, np.arange(texts.size + 1))
        )

    spans, n_covered = compute_coverage(limits.min_repeat)
    return {
        "n_words": words.counts,
        "word_chars": np.diff(texts.offsets)
        - texts.tally(WHITESPACE + _CONTINUATION_BYTES),
        "n_symbols": texts.tally(SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": compute_coverage(limits.window)[1],
        "n_covered_words": n_covered,
        "longest_repeat": segment_maxima(repeat_lengths, words.offsets),
        "repeat_spans": build_span_list_array(*spans, texts.size),
    }
