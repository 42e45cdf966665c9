"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008), used to find similar sets within a single tile."""

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice
from math import log2

import numpy as np

from buysignal.llm.shingles import ShingleSets, required_overlap
from buysignal.llm.texts import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
)

# Cost of a binary search probe relative to a heap operation. It is low because probes are vectorized.
_PROBE_COST = 0.002
_PROBE_BATCH_SIZE = 1 << 20


def link_similar(
    sets: ShingleSets, labels: np.ndarray, sides: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return new component labels, merging sets with Jaccard similarity >= ``threshold`` under the smaller label.

    Two sets are compared only if their ``sides`` sum to zero: side 0 is a self-join, and side 1 is joined with -1.
    Each set is queried against the smaller sets, skipping those that already share its label, so a cluster of
    near-duplicates takes linear work.
    """
    index = _InvertedIndex(sets, sides, threshold)
    labels = labels[index.order]
    for query, eligible in index.queries():
        candidate_mask = bytearray(eligible & (labels[:query] != labels[query]))
        for matches in index.search(query, candidate_mask):
            labels_to_merge = np.append(labels[matches], labels[query])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
            candidate_mask[:] = bytes(eligible & (labels[:query] != labels[query]))
    return labels[np.argsort(index.order)]


def count_similar(
    sets: ShingleSets, row_counts: np.ndarray, sides: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Sum ``row_counts`` over each set's matches. A non-empty set on side 0 also counts its own duplicates."""
    index = _InvertedIndex(sets, sides, threshold)
    counts = np.where((sides == 0) & (sets.sizes > 0), row_counts - 1, 0)
    for query, eligible in index.queries():
        for matches in index.search(query, bytearray(eligible)):
            query_idx = index.order[query]
            match_indices = index.order[matches]
            counts[query_idx] += row_counts[match_indices].sum()
            counts[match_indices] += row_counts[query_idx]
    return counts


def merge_skip(
    postings: memoryview,
    list_ranges: list[tuple[int, int]],
    min_count: int,
    candidate_mask: bytearray,
) -> Iterator[tuple]:
    """Yield ``(set_id, count)`` for each candidate that appears in at least ``min_count`` sorted posting lists.

    If the smallest id appears in too few lists, so does every id below the ``min_count``-th smallest list head, so
    the preceding lists skip ahead by binary search. The caller may clear ``candidate_mask`` entries while iterating.
    """
    heap = [(postings[start], start, end) for start, end in list_ranges]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            if candidate_mask[min_id]:
                yield min_id, len(popped)
            target = candidate_mask.find(1, min_id + 1)
        else:
            popped += [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = candidate_mask.find(1, heap[0][0])
        if target < 0:
            return
        for _, start, end in popped:
            if (start := bisect_left(postings, target, start, end)) < end:
                heapq.heappush(heap, (postings[start], start, end))


class _InvertedIndex:
    """Inverted index over sets numbered by size. Each token occurrence stores the range of postings that precede it."""

    def __init__(self, sets: ShingleSets, sides: np.ndarray, threshold: Fraction):
        self.order = np.argsort(sets.sizes, kind="stable")
        self.threshold = threshold
        self.sizes, self.sides = sets.sizes[self.order], sides[self.order]
        self.required, self.offsets = required_overlap(
            self.sizes, threshold
        ), lengths_to_offsets(self.sizes)
        tokens = sets.tokens[concat_ranges(sets.offsets[self.order], self.sizes)]
        token_order = np.argsort(tokens, kind="stable")
        positions = np.arange(len(tokens))
        set_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)[token_order]
        list_starts = np.maximum.accumulate(
            np.where(run_start_mask(tokens[token_order]), positions, 0)
        )
        self.postings, self.keys = (
            memoryview(set_ids),
            list_starts * len(self.sizes) + set_ids,
        )
        self.starts = np.empty_like(positions)
        self.earlier = np.empty_like(positions)
        self.starts[token_order], self.earlier[token_order] = (
            list_starts,
            positions - list_starts,
        )

    def queries(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set that shares enough tokens with earlier sets, and a mask of those eligible for comparison."""
        shared_counts = segment_sums(self.earlier > 0, self.offsets)
        for query in np.flatnonzero(
            (shared_counts >= self.required) & (self.sizes > 0)
        ):
            yield query, (self.sizes[:query] >= self.required[query]) & (
                self.sides[:query] == -self.sides[query]
            )

    def search(self, query: int, candidate_mask: bytearray) -> Iterator[np.ndarray]:
        """Yield batches of earlier candidates that meet the threshold, by merging short lists and probing long ones."""
        if 1 not in candidate_mask:
            return
        entries = np.arange(self.offsets[query], self.offsets[query + 1])
        entries = entries[self.earlier[entries] > 0]
        entries = entries[np.argsort(-self.earlier[entries])]
        starts = self.starts[entries]
        lengths = self.earlier[entries]
        min_overlap = int(self.required[query])
        n_long = min(
            min_overlap - 1, int(min_overlap / (_PROBE_COST * log2(lengths[0]) + 1))
        )
        short_ranges = list(
            zip(starts[n_long:].tolist(), (starts + lengths)[n_long:].tolist())
        )
        candidates = merge_skip(
            self.postings, short_ranges, min_overlap - n_long, candidate_mask
        )
        long_keys = np.sort(starts[:n_long]) * len(self.sizes)
        # Start with small batches, since one match often prunes all remaining candidates.
        batch_size = 1
        while batch := list(islice(candidates, batch_size)):
            candidate_ids, counts = np.array(batch).T
            probes = long_keys[:, None] + candidate_ids
            overlaps = counts + (
                self.keys[np.searchsorted(self.keys, probes)] == probes
            ).sum(axis=0)
            unions = self.sizes[query] + self.sizes[candidate_ids] - overlaps
            if len(
                matches := candidate_ids[
                    overlaps * self.threshold.denominator
                    >= unions * self.threshold.numerator
                ]
            ):
                yield matches
            batch_size = min(4 * batch_size, 1 + _PROBE_BATCH_SIZE // (n_long + 1))
