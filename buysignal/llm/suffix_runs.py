"""Suffix shuffle: write sorted runs from texts, relay them, and find duplicate substrings in the merged runs.

A *window* is a ``length``-byte substring of a text. Its *anchor* is the position of its minimizer (the short substring
with the smallest hash), so equal windows have the same anchor offset and adjacent windows usually share an anchor. Only
suffixes that start at anchors are sorted. Each is truncated to the bytes its windows need and stored with its left
context as a row: ``length`` bytes from the anchor, followed by the bytes before the anchor, both zero-padded.

Each text has an ``id``, which defines document order, and a ``variant``, which distinguishes texts with the same id.

Each run targets a *group* of consecutive buckets and is routed to any one of that group's tasks. A relay task merges
its input runs and repartitions them into smaller groups, until each group is a single bucket.
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from buysignal.llm.string_merge import (
    adjacent_lcps,
    merge_runs,
    restore_prefixes,
    sorted_order,
)
from buysignal.llm.texts import (
    Texts,
    iter_chunks,
    load_uint64_windows,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    merge_spans,
)

RUN_SCHEMA = "task int, heads binary, places binary, tails binary, spans binary"
SPAN_SCHEMA = "id long, variant long, start long, end long"
ANCHOR_BYTES = 14
MAX_LENGTH = 128

_SEGMENT_BYTES = 1 << 17
_POSITION_BITS = np.uint64(24)
_SUFFIXES_PER_SORT = 250_000
_HEADER_DTYPE = np.dtype(
    [
        ("lcp", "u1"),
        ("left", "u1"),
        ("right", "u1"),
        ("bucket", "<i4"),
        ("n_places", "<i4"),
        ("doc", "<i8"),
    ]
)
_POSITION_DTYPE = np.dtype([("anchor", "<u4"), ("variant", "<i8")])


class Suffixes(NamedTuple):
    """Suffix rows with their ``left`` and ``right`` lengths, document id, variant, anchor position and routing hash."""

    rows: np.ndarray
    left: np.ndarray
    right: np.ndarray
    docs: np.ndarray
    variants: np.ndarray
    places: np.ndarray
    routes: np.ndarray


def suffixes_per_byte(length: int) -> float:
    """Return the expected number of anchors per byte of text."""
    return 2 / (_max_anchor_offset(length) + 2)


def count_anchors(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Count distinct rows per anchor in each suffix batch, and yield the anchors that have more than one."""
    for suffixes in _iter_suffix_batches(batches, length, np.zeros(0, np.uint64)):
        _, distinct_idx = np.unique(_row_hashes(suffixes.rows), return_index=True)
        routes, counts = np.unique(suffixes.routes[distinct_idx], return_counts=True)
        yield pa.record_batch(
            {"route": routes[counts > 1].view(np.int64), "count": counts[counts > 1]}
        )


def group_sizes(n_buckets: int, max_fan_out: int) -> list[int]:
    """Return the rounded-up bucket count, then each level's group size, using the fewest levels the fan-out allows."""
    n_levels = next(
        n_levels for n_levels in count(1) if max_fan_out**n_levels >= n_buckets
    )
    fan_out = next(fan_out for fan_out in count(1) if fan_out**n_levels >= n_buckets)
    return [fan_out**level for level in range(n_levels, -1, -1)]


def write_runs(
    batches: Iterator[pa.RecordBatch],
    length: int,
    n_buckets: int,
    hot: np.ndarray,
    group_size: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of the texts, and yield one front-coded run per group for every few megabytes of text."""
    for suffixes in _iter_suffix_batches(batches, length, hot):
        headers = np.ones(len(suffixes.rows), _HEADER_DTYPE)
        positions = np.empty(len(suffixes.rows), _POSITION_DTYPE)
        headers["left"], headers["right"], headers["doc"] = (
            suffixes.left,
            suffixes.right,
            suffixes.docs,
        )
        headers["bucket"] = suffixes.routes % np.uint64(n_buckets)
        positions["anchor"], positions["variant"] = suffixes.places, suffixes.variants
        order = sorted_order(suffixes.rows, headers["bucket"] // group_size)
        rows = suffixes.rows[order]
        del suffixes
        yield _front_code_runs(
            rows, headers.take(order), positions.take(order), [], length, group_size
        )


def relay_runs(
    batches: Iterator[pa.RecordBatch], length: int, group_size: int
) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one task, and yield one run per subgroup."""
    if runs := [run for batch in batches for run in batch.to_pylist()]:
        # Shuffle order is nondeterministic, so sort the runs to ensure a retried task produces the same output.
        runs.sort(key=lambda run: (run["heads"], run["places"], run["tails"]))
        rows, headers, positions, span_chunks, order, _ = _decode_and_merge_runs(
            runs, length
        )
        order = order[np.argsort(headers["bucket"][order] // group_size, kind="stable")]
        positions = positions.take(
            concat_ranges(
                lengths_to_offsets(headers["n_places"])[order],
                headers["n_places"][order],
            )
        )
        yield _front_code_runs(
            rows[order], headers.take(order), positions, span_chunks, length, group_size
        )


def read_repeats(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one bucket, and yield the spans of windows that also occur in a document with a lower id."""
    runs = [run for batch in batches for run in batch.to_pylist()]
    if not runs:
        return
    rows, headers, positions, span_chunks, order, lcps = _decode_and_merge_runs(
        runs, length
    )
    duplicate_idx, min_offsets, max_offsets = _find_repeated_windows(
        rows, headers, order, lcps, length
    )
    counts = headers["n_places"][duplicate_idx].astype(np.int64)
    positions = positions[
        concat_ranges(lengths_to_offsets(headers["n_places"])[duplicate_idx], counts)
    ]
    anchors = positions["anchor"].astype(np.int64)
    doc_ids, min_offsets, max_offsets = (
        np.repeat(values, counts)
        for values in (headers["doc"][duplicate_idx], min_offsets, max_offsets)
    )
    span_chunks.append(
        _merge_spans(
            doc_ids,
            positions["variant"],
            anchors - max_offsets,
            anchors - min_offsets + length,
        )
    )
    yield pa.record_batch(
        list(np.concatenate(span_chunks, axis=1)), ["id", "variant", "start", "end"]
    )


def _front_code_runs(
    rows: np.ndarray,
    headers: np.ndarray,
    positions: np.ndarray,
    span_chunks: list[np.ndarray],
    length: int,
    group_size: int,
) -> pa.RecordBatch:
    """Encode one front-coded run per group. Rows must be sorted by ascending group and then bytewise.

    Identical rows are deduplicated, keeping the lowest document id. Occurrences in other documents are already known
    to be duplicates and are emitted as ``spans``, along with the previously found ``span_chunks``.
    """
    groups = headers["bucket"] // group_size
    lcps = np.where(run_start_mask(groups), 0, adjacent_lcps(rows))
    is_first = (
        (lcps < rows.shape[1])
        | run_start_mask(headers["left"])
        | run_start_mask(headers["right"])
    )
    distinct_idx = np.flatnonzero(is_first)
    min_doc_ids = np.minimum.reduceat(headers["doc"], distinct_idx)
    is_later_doc = headers["doc"] > min_doc_ids[np.cumsum(is_first) - 1]
    is_duplicate = np.repeat(is_later_doc, headers["n_places"])
    doc_ids, left, right = (
        np.repeat(headers[name][is_later_doc], headers["n_places"][is_later_doc])
        for name in ("doc", "left", "right")
    )
    anchors = positions["anchor"][is_duplicate].astype(np.int64)
    spans = np.hstack(
        [
            *span_chunks,
            _merge_spans(
                doc_ids,
                positions["variant"][is_duplicate],
                anchors - left,
                anchors + right,
            ),
        ]
    )

    n_positions = np.add.reduceat(headers["n_places"] * ~is_later_doc, distinct_idx)
    headers, positions, position_offsets = (
        headers.take(distinct_idx),
        positions.compress(~is_duplicate),
        lengths_to_offsets(n_positions),
    )
    headers["lcp"], headers["n_places"], headers["doc"] = (
        lcps[distinct_idx],
        n_positions,
        min_doc_ids,
    )
    bounds = np.append(
        np.flatnonzero(run_start_mask(groups[distinct_idx])), len(distinct_idx)
    )
    runs = []
    for start, end in zip(bounds, bounds[1:]):
        packed_headers = _pack(headers[start:end])
        runs.append(
            {
                "task": groups[distinct_idx[start]] * group_size
                + zlib.crc32(packed_headers) % group_size,
                "heads": packed_headers,
                "places": _pack(
                    positions[position_offsets[start] : position_offsets[end]]
                ),
                "tails": _pack(
                    rows[distinct_idx[start:end]][
                        _stored_bytes_mask(headers[start:end], length)
                    ]
                ),
            }
        )
    runs[int(min_doc_ids[0]) % len(runs)]["spans"] = _pack(spans.ravel())
    binary_fields = [
        (name, pa.binary()) for name in ("heads", "places", "tails", "spans")
    ]
    return pa.RecordBatch.from_pylist(
        runs, pa.schema([("task", pa.int32()), *binary_fields])
    )


def _decode_and_merge_runs(runs: list[dict], length: int) -> tuple:
    """Decode runs and return their concatenated rows, headers, positions and spans, plus the merged order and LCPs."""
    span_chunks = [
        _unpack(run["spans"], np.dtype("<i8")).reshape(4, -1)
        for run in runs
        if run["spans"]
    ]
    headers = [_unpack(run["heads"], _HEADER_DTYPE) for run in runs]
    run_offsets, headers = lengths_to_offsets(
        [len(part) for part in headers]
    ), np.concatenate(headers)
    positions = np.concatenate(
        [_unpack(run["places"], _POSITION_DTYPE) for run in runs]
    )
    rows = np.zeros((len(headers), length + _max_anchor_offset(length)), np.uint8)
    lcps = headers["lcp"].astype(np.int32)
    rows[_stored_bytes_mask(headers, length)] = np.concatenate(
        [_unpack(run["tails"], np.dtype("u1")) for run in runs]
    )
    restore_prefixes(rows, lcps)
    return rows, headers, positions, span_chunks, *merge_runs(rows, lcps, run_offsets)


def _merge_spans(
    doc_ids: np.ndarray, variants: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge each text's spans into maximal intervals, returned as the four columns of ``SPAN_SCHEMA``."""
    order = np.lexsort((variants, doc_ids))
    doc_ids = doc_ids[order]
    variants = variants[order]
    is_first = run_start_mask(doc_ids) | run_start_mask(variants)
    text_idx, starts, ends = merge_spans(
        np.cumsum(is_first) - 1, starts[order], ends[order]
    )
    return np.stack(
        [doc_ids[is_first][text_idx], variants[is_first][text_idx], starts, ends]
    )


def _find_repeated_windows(
    rows: np.ndarray,
    headers: np.ndarray,
    order: np.ndarray,
    lcps: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return indices of rows that share windows with a lower-id document, and those windows' min and max offsets.

    Two windows that start ``offset`` bytes before their anchors are equal if their suffixes share an LCP interval
    of depth ``length - offset`` and their reversed left contexts share one of depth ``offset``.
    """
    max_lcps = np.maximum(lcps, np.roll(lcps, -1))
    lower_bounds = length - np.minimum(max_lcps, headers["right"][order])
    upper_bounds = headers["left"][order]
    ranks = np.flatnonzero(lower_bounds <= upper_bounds)
    candidates = order[ranks]
    lower_bounds = lower_bounds[ranks]
    upper_bounds = upper_bounds[ranks]
    doc_ids = headers["doc"][candidates]
    reversed_left = np.ascontiguousarray(rows[candidates, : length - 1 : -1])
    by_left = sorted_order(reversed_left)
    left_lcps = adjacent_lcps(reversed_left[by_left])
    left_ranks = np.argsort(by_left)
    min_offsets = np.full(len(candidates), length)
    max_offsets = np.full(len(candidates), -1)
    for offset in range(_max_anchor_offset(length) + 1):
        active_idx = np.flatnonzero((lower_bounds <= offset) & (offset <= upper_bounds))
        right_interval = np.cumsum(lcps < length - offset)[ranks[active_idx]]
        window_keys = (
            right_interval * (len(candidates) + 1)
            + np.cumsum(left_lcps < offset)[left_ranks[active_idx]]
        )
        by_window = np.argsort(window_keys, kind="stable")
        active_idx = active_idx[by_window]
        is_first = run_start_mask(window_keys[by_window])
        min_doc_ids = np.minimum.reduceat(doc_ids[active_idx], np.flatnonzero(is_first))
        duplicate_idx = active_idx[
            doc_ids[active_idx] > min_doc_ids[np.cumsum(is_first) - 1]
        ]
        min_offsets[duplicate_idx], max_offsets[duplicate_idx] = (
            np.minimum(min_offsets[duplicate_idx], offset),
            offset,
        )
    has_duplicate = max_offsets >= 0
    return (
        candidates[has_duplicate],
        min_offsets[has_duplicate],
        max_offsets[has_duplicate],
    )


def _max_anchor_offset(length: int) -> int:
    """Return the maximum offset of an anchor from the start of its window."""
    return length - min(ANCHOR_BYTES, length - 1)


def _non_padding_mask(left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the bytes in each row that hold text rather than padding."""
    byte_idx = np.arange(length + _max_anchor_offset(length), dtype=np.uint8)
    return (byte_idx < right[:, None]) | (byte_idx >= (len(byte_idx) - left)[:, None])


def _stored_bytes_mask(headers: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the bytes stored in a run, excluding padding and the prefix shared with the previous row."""
    mask = _non_padding_mask(headers["left"], headers["right"], length)
    mask &= np.arange(mask.shape[1], dtype=np.uint8) >= headers["lcp"][:, None]
    return mask


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle an array so that similar bytes are adjacent, then compress it with zstd."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes, dtype: np.dtype) -> np.ndarray:
    planes = pa.decompress(
        packed[4:], int.from_bytes(packed[:4], "little"), "zstd", asbytes=True
    )
    return np.frombuffer(
        np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, -1).T.tobytes(), dtype
    )


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    words = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view(np.uint64)
    return splitmix64(
        splitmix64(words + np.arange(words.shape[1], dtype=np.uint64)).sum(axis=1)
    )


def _iter_suffix_batches(
    batches: Iterable[pa.RecordBatch], length: int, hot: np.ndarray
) -> Iterator[Suffixes]:
    """Yield the suffixes of all texts in batches small enough to sort in memory."""
    buffer, n_buffered = [], 0

    def flush() -> Suffixes:
        suffixes = Suffixes(*map(np.concatenate, zip(*buffer)))
        buffer.clear()
        return suffixes

    for text_keys, base_offset, texts in _iter_text_segments(batches, length):
        buffer.append(_extract_suffixes(text_keys, base_offset, texts, length, hot))
        n_buffered += len(buffer[-1].rows)
        if n_buffered >= _SUFFIXES_PER_SORT:
            n_buffered = 0
            yield flush()
    if n_buffered:
        yield flush()


def _iter_text_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[tuple[np.ndarray, int, Texts]]:
    """Yield text chunks with their (id, variant) keys and base offset, splitting long texts into overlapping chunks."""
    for batch in batches:
        text_keys = np.stack([batch["id"].to_numpy(), batch["variant"].to_numpy()])
        for texts in iter_chunks(batch["text"], _SEGMENT_BYTES):
            for base_offset in range(0, len(texts.raw) - length + 1, _SEGMENT_BYTES):
                raw = texts.raw[base_offset : base_offset + _SEGMENT_BYTES + length - 1]
                yield text_keys[:, : texts.size], base_offset, Texts(
                    raw, np.clip(texts.offsets - base_offset, 0, len(raw))
                )
            text_keys = text_keys[:, texts.size :]


def _extract_suffixes(
    text_keys: np.ndarray, base_offset: int, texts: Texts, length: int, hot: np.ndarray
) -> Suffixes:
    """Build one row for each run of consecutive windows that share an anchor.

    All rows for an anchor hash to the same bucket. To avoid skew, each window of a ``hot`` anchor gets its own row
    instead, anchored at the window start and partitioned by a hash of the whole window.
    """
    max_offset = _max_anchor_offset(length)
    minimizers = _anchor_keys(texts.raw, length - max_offset, max_offset + 1)
    windows_per_text = np.maximum(np.diff(texts.offsets) - length + 1, 0)
    is_run_start = run_start_mask(minimizers)
    # Also split where each text's windows start and end. Windows in between cross a text boundary and are dropped.
    is_run_start[texts.offsets[:-1][windows_per_text > 0]] = True
    limits = texts.offsets[:-1] + windows_per_text
    is_run_start[limits[limits < len(is_run_start)]] = True
    starts = np.flatnonzero(is_run_start)
    counts, text_idx = (
        np.diff(starts, append=len(is_run_start)),
        np.searchsorted(texts.offsets, starts, "right") - 1,
    )
    starts, counts, text_idx = (
        values[starts < limits[text_idx]] for values in (starts, counts, text_idx)
    )
    routes = splitmix64(minimizers[starts] >> _POSITION_BITS)
    anchors = (
        minimizers[starts] & (np.uint64(1) << _POSITION_BITS) - np.uint64(1)
    ).astype(np.int64)

    is_hot = np.isin(routes, hot)
    hot_starts = concat_ranges(starts[is_hot], counts[is_hot])
    text_idx = np.concatenate(
        [text_idx[~is_hot], np.repeat(text_idx[is_hot], counts[is_hot])]
    )
    left = np.concatenate(
        [(anchors - starts)[~is_hot], np.zeros_like(hot_starts)]
    ).astype(np.uint8)
    right = (
        np.concatenate(
            [(starts + counts - 1 - anchors)[~is_hot], np.zeros_like(hot_starts)]
        )
        + length
    )
    anchors = np.concatenate([anchors[~is_hot], hot_starts])
    right = right.astype(np.uint8)

    padded = np.frombuffer(bytes(max_offset) + texts.raw + bytes(length), np.uint8)
    rows = np.roll(
        sliding_window_view(padded, max_offset + length)[anchors], length, axis=1
    )
    rows *= _non_padding_mask(left, right, length)
    routes = np.concatenate(
        [routes[~is_hot], _row_hashes(rows[len(rows) - len(hot_starts) :])]
    )
    return Suffixes(
        rows,
        left,
        right,
        *text_keys[:, text_idx],
        anchors - texts.offsets[text_idx] + base_offset,
        routes,
    )


def _anchor_keys(raw: bytes, anchor_size: int, n_candidates: int) -> np.ndarray:
    """Return each window's minimizer among its ``n_candidates`` substrings of ``anchor_size`` bytes.

    Each key packs the hash into the high bits and the position into the low bits.
    """
    words = load_uint64_windows(raw)
    n_substrings = len(raw) - anchor_size + 1
    keys = np.zeros(n_substrings, np.uint64)
    for start in range(0, anchor_size, 8):
        keys ^= words[start : start + n_substrings] << np.uint64(
            8 * max(0, start + 8 - anchor_size)
        )
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys = keys >> _POSITION_BITS << _POSITION_BITS | np.arange(
        n_substrings, dtype=np.uint64
    )
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        keys = np.minimum(keys[:-step], keys[step:])
        n_covered = n_covered + step
    return keys
