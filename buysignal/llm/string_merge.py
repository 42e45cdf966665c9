"""Sorting, front coding and merging of byte strings while maintaining longest common prefix (LCP) arrays.

Strings are stored as zero-padded rows of a matrix. ``lcps[i]`` is the number of leading bytes that row ``i``
shares with the previous row.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from buysignal.llm.texts import run_start_mask

_EXHAUSTED = -1
_ROWS_PER_TREE = 192
_SAMPLES_PER_TREE = 24


def sorted_order(rows: np.ndarray, groups: np.ndarray | None = None) -> np.ndarray:
    """Return the indices that sort the rows by ascending group, if given, and then bytewise."""
    strings = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]
    )
    keys = {"row": strings} if groups is None else {"group": groups, "row": strings}
    return (
        pc.sort_indices(pa.record_batch(keys), [(name, "ascending") for name in keys])
        .to_numpy()
        .astype(np.int64)
    )


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in bytes, of each pair of rows."""
    is_mismatch = np.ones((len(left), left.shape[1] + 1), bool)
    np.not_equal(left, right, out=is_mismatch[:, :-1])
    return is_mismatch.argmax(axis=1)


def adjacent_lcps(rows: np.ndarray) -> np.ndarray:
    """Return each row's LCP with the previous row, or zero for the first row."""
    lcps = np.zeros(len(rows), np.int64)
    lcps[1:] = common_prefix_lengths(rows[1:], rows[:-1])
    return lcps


def restore_prefixes(rows: np.ndarray, lcps: np.ndarray) -> None:
    """Decode front-coded rows in place by filling in the prefix each row shares with the previous row."""
    missing_idx = np.arange(len(rows))
    for byte_idx in range(rows.shape[1]):
        missing_idx = missing_idx[lcps[missing_idx] > byte_idx]
        # Forward-fill this byte from the last row that stores it.
        is_gap_start = run_start_mask(missing_idx - np.arange(len(missing_idx)))
        rows[missing_idx, byte_idx] = rows[
            np.maximum.accumulate(np.where(is_gap_start, missing_idx - 1, 0)), byte_idx
        ]


def merge_runs(
    rows: np.ndarray, lcps: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs with LCP loser trees (Bingmann, Eberle and Sanders) and return the merged order and LCPs.

    Splitters partition the runs into ranges, each merged independently by its own tree. The trees advance in
    lockstep, so each comparison is vectorised across all of them.
    """
    bounds = _partition_runs(rows, run_offsets)
    sizes = (bounds[1:] - bounds[:-1]).sum(axis=1)
    output_offsets = np.cumsum(sizes) - sizes
    # Sort the trees by descending size so that the active ones always form a leading slice.
    by_size = np.argsort(-sizes)
    forest = _LoserTreeForest(rows, lcps, bounds[:-1][by_size], bounds[1:][by_size])
    tree_offsets = output_offsets[by_size]
    active_counts = np.searchsorted(-sizes[by_size], -np.arange(sizes.max()))
    order = np.empty(len(rows), np.int64)
    merged_lcps = np.empty(len(rows), np.int64)
    for step, n_active in enumerate(active_counts):
        (
            order[tree_offsets[:n_active] + step],
            merged_lcps[tree_offsets[:n_active] + step],
        ) = forest.pop(n_active)
    boundary_idx = output_offsets[(sizes > 0) & (output_offsets > 0)]
    merged_lcps[boundary_idx] = common_prefix_lengths(
        rows[order[boundary_idx]], rows[order[boundary_idx - 1]]
    )
    return order, merged_lcps


def _partition_runs(rows: np.ndarray, run_offsets: np.ndarray) -> np.ndarray:
    """Return the partition boundaries of each run: its start, the lower bound of each splitter, and its end."""
    strings = rows.view(f"S{rows.shape[1]}").ravel()
    stride = max(_ROWS_PER_TREE, len(run_offsets)) // _SAMPLES_PER_TREE
    splitters = np.sort(strings[::stride])[_SAMPLES_PER_TREE::_SAMPLES_PER_TREE]
    splits = [
        start + np.searchsorted(strings[start:end], splitters)
        for start, end in zip(run_offsets, run_offsets[1:])
    ]
    return np.vstack([run_offsets[:-1], np.stack(splits, axis=1), run_offsets[1:]])


class _LoserTreeForest:
    """A vectorised batch of loser trees. Each node stores the loser of its comparison and its LCP with the winner."""

    def __init__(
        self, rows: np.ndarray, lcps: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ):
        n_trees, n_runs = starts.shape
        self.width = rows.shape[1]
        self.leaves = 1 << (n_runs - 1).bit_length()
        self.bytes = np.concatenate(
            [rows.ravel(), np.zeros(2 * self.width + 1, np.uint8)]
        )
        self.tails = sliding_window_view(self.bytes, self.width)
        self.run_of = np.repeat(
            np.arange(n_runs), ends.max(axis=0) - starts.min(axis=0)
        )
        # Terminate each range with a sentinel that loses every comparison without any bytes being read.
        self.next_lcps = np.append(lcps[1:], _EXHAUSTED).astype(np.int32)
        self.next_lcps[ends[ends > starts] - 1] = _EXHAUSTED

        padding = ((0, 0), (0, self.leaves - n_runs))
        winners = np.pad(starts, padding).ravel()
        winner_lcps = (
            np.where(np.pad(ends > starts, padding), 0, _EXHAUSTED)
            .astype(np.int32)
            .ravel()
        )
        losers = np.zeros((n_trees, self.leaves), np.int64)
        loser_lcps = np.zeros((n_trees, self.leaves), np.int32)
        n_nodes = self.leaves // 2
        while n_nodes:
            winners, winner_lcps, level_losers, level_lcps = self._play(
                winners[::2], winner_lcps[::2], winners[1::2], winner_lcps[1::2]
            )
            losers[:, n_nodes : 2 * n_nodes] = level_losers.reshape(n_trees, n_nodes)
            loser_lcps[:, n_nodes : 2 * n_nodes] = level_lcps.reshape(n_trees, n_nodes)
            n_nodes //= 2
        self.winners = winners
        self.winner_lcps = winner_lcps
        self.losers = losers.ravel()
        self.loser_lcps = loser_lcps.ravel()

    def pop(self, n_active: int) -> tuple[np.ndarray, np.ndarray]:
        """Pop the smallest row, and its LCP with the previously popped row, from the first ``n_active`` trees."""
        popped = self.winners[:n_active]
        popped_lcps = self.winner_lcps[:n_active]
        candidates = popped + 1
        candidate_lcps = self.next_lcps[popped]
        tree_offsets = np.arange(n_active) * self.leaves
        leaf = self.run_of[popped] + self.leaves
        for level in range(1, self.leaves.bit_length()):
            node = tree_offsets + (leaf >> level)
            result = self._play(
                candidates, candidate_lcps, self.losers[node], self.loser_lcps[node]
            )
            candidates, candidate_lcps, self.losers[node], self.loser_lcps[node] = (
                result
            )
        self.winners, self.winner_lcps = candidates, candidate_lcps
        return popped, popped_lcps

    def _play(
        self, a: np.ndarray, a_lcps: np.ndarray, b: np.ndarray, b_lcps: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compare row pairs, given their LCPs with a common smaller row, and return winners and losers with LCPs.

        The row with the longer LCP wins. Bytes are compared only on a tie, starting after the known common prefix.
        """
        b_wins = b_lcps > a_lcps
        loser_lcps = np.minimum(a_lcps, b_lcps)
        tied = np.flatnonzero((a_lcps == b_lcps) & (a_lcps != _EXHAUSTED))
        known_lcps = a_lcps[tied]
        a_pos = a[tied] * self.width + known_lcps
        b_pos = b[tied] * self.width + known_lcps
        extra_lcps = np.minimum(
            common_prefix_lengths(self.tails[a_pos], self.tails[b_pos]),
            self.width - known_lcps,
        )
        loser_lcps[tied] = known_lcps + extra_lcps
        b_wins[tied] = self.bytes[b_pos + extra_lcps] < self.bytes[a_pos + extra_lcps]
        return (
            np.where(b_wins, b, a),
            np.maximum(a_lcps, b_lcps),
            np.where(b_wins, a, b),
            loser_lcps,
        )
