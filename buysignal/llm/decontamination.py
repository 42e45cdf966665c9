"""Detect benchmark contamination in documents using word-level Wu-Manber multi-pattern search.

The patterns are sliding windows (word n-grams) over the benchmark items. A shift table, indexed by the block of words
ending at the cursor, gives how far the cursor can advance without missing a match. When the shift is zero, the block
hash selects a bucket of candidate patterns. A prefix hash narrows the bucket, even when many patterns share a suffix,
and the remaining candidates are verified word by word. The search does not shuffle documents.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_union,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from buysignal.llm.frames import (
    column,
    materialize,
    unique_column_name,
    text_digest,
    make_text_udf,
    with_struct_fields,
    workspace,
)
from buysignal.llm.texts import (
    ASCII_NON_ALPHANUMERIC,
    Texts,
    Words,
    iter_chunks,
    distinct,
    expand_segments,
    build_list_array,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    build_span_list_array,
    split_words,
    merge_spans,
)

_BLOCK_WORDS = 3
_LANE_WORDS = 128
_ITEM_BATCH_SIZE = 2**20
_MATCH_SCHEMA = "n_words long, hit_spans array<struct<start: long, end: long>>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    pass_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans``, ``n_hit``, ``item_ids`` and ``contaminated`` to every document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A pattern is ``window``
    consecutive words of an item, or the whole item if it is shorter. ``hit_spans`` holds the maximal word ranges
    covered by matches, and ``item_ids`` holds the IDs of the matched items as sorted distinct strings.

    Null text has no words and never matches. An item with a null ID can match but is omitted from ``item_ids``. Rows
    with the same item ID count as one item, and duplicate documents get the same result.

    The benchmark's size is computed first, and it is sent to tasks in partitions of about ``pass_bytes``. Each
    partition takes one pass over the documents. Additional passes write only their matches, which are joined back to
    the documents once.
    """
    items = benchmark.select(
        column(item_key).cast("string").alias("id"), column(item_text).alias("text")
    )
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "id", "text")))).first()[0] or 0
    )
    n_passes = max(1, -(-total_bytes // pass_bytes))

    def build_search_expr(pass_idx: int) -> Column:
        partition = (
            items.filter(pmod(xxhash64("id", "text"), lit(n_passes)) == pass_idx)
            .distinct()
            .toArrow()
        )
        return make_text_udf(_Searcher(partition, window).search, _MATCH_SCHEMA)(
            column(text)
        )

    match_col, digest_col, extra_col = (
        unique_column_name(docs, name) for name in ("found", "digest", "further")
    )
    df = docs.withColumn(match_col, build_search_expr(0))
    if n_passes > 1:
        matches = _find_matches(
            docs, text_digest(column(text)), map(build_search_expr, range(1, n_passes))
        ).toDF(digest_col, extra_col)
        joined = df.withColumn(digest_col, text_digest(column(text))).join(
            matches, digest_col, "left"
        )
        merged = when(col(extra_col).isNull(), col(match_col)).otherwise(
            _merge_matches(col(extra_col), col(match_col))
        )
        df = joined.withColumn(match_col, merged).drop(digest_col, extra_col)
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    result = (
        with_struct_fields(df, col(match_col))
        .drop(match_col)
        .withColumn("n_hit", n_hit)
    )
    return result.withColumn("contaminated", col("n_hit") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Return the documents that ``find_contamination`` does not flag, with their columns unchanged."""
    packed = docs.select(
        struct(*map(column, docs.columns)).alias("row"), column(text).alias("text")
    )
    return (
        find_contamination(packed, benchmark, **options)
        .filter(~col("contaminated"))
        .select("row.*")
    )


def _find_matches(
    docs: DataFrame, digest: Column, search_exprs: Iterator[Column]
) -> DataFrame:
    """Collect all search matches into one row per matched text's ``digest``. Duplicate texts share a row."""
    with workspace(docs.sparkSession) as persist_result:
        results = (
            docs.select(digest.alias("digest"), expr.alias("found"))
            for expr in search_exprs
        )
        matches = [
            materialize(df.filter("size(found.hit_spans) > 0").distinct())
            for df in results
        ]
        aggs = (
            flatten(collect_list(f"found.{name}")).alias(name)
            for name in ("hit_spans", "item_ids")
        )
        return persist_result(
            reduce(DataFrame.union, matches)
            .groupBy("digest")
            .agg(struct(*aggs).alias("found"))
        )


def _merge_matches(left: Column, right: Column) -> Column:
    """Merge two match structs. Their spans and item IDs may overlap and need not be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end", greatest(last["end"], span["end"]))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span["start"] <= last["end"], merged).otherwise(
            array_append(acc, span)
        )

    spans = sort_array(concat(left["hit_spans"], right["hit_spans"]))
    merged_spans = aggregate(spans, F.slice(right["hit_spans"], 1, 0), merge_span)
    item_ids = sort_array(array_union(left["item_ids"], right["item_ids"]))
    return right.withField("hit_spans", merged_spans).withField("item_ids", item_ids)


class _Table(NamedTuple):
    """Index of distinct patterns of one ``length``, as ``starts`` in the benchmark's ``codes``, sorted by ``keys``."""

    codes: np.ndarray
    length: int
    starts: np.ndarray
    keys: np.ndarray
    shifts: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray

    @classmethod
    def build(
        cls, codes: np.ndarray, starts: np.ndarray, length: int, items: np.ndarray
    ) -> "_Table":
        block_size = min(_BLOCK_WORDS, length)
        bits = max(10, (8 * len(starts)).bit_length())
        shifts = np.full(1 << bits, min(length - block_size + 1, 255), np.uint8)
        for block_end in range(block_size - 1, length):
            shifts[_block_buckets(codes, starts + block_end, block_size, bits)] = min(
                length - 1 - block_end, 255
            )
        keys = _window_keys(codes, starts + length - 1, length, bits)
        order = np.argsort(keys)
        starts = starts[order]
        is_first = np.zeros(len(order), bool)
        for position in range(length):
            is_first |= run_start_mask(codes[starts + position])
        offsets = np.append(np.flatnonzero(is_first), len(is_first)).astype(np.int32)
        return cls(
            codes,
            length,
            starts[is_first].astype(np.int32),
            keys[order[is_first]],
            shifts,
            offsets,
            items[order],
        )

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern ID of every match."""
        bits = len(self.shifts).bit_length() - 1
        ends = self._stops(codes, bits)
        keys = _window_keys(codes, ends, self.length, bits)
        low = np.searchsorted(self.keys, keys)
        candidate_counts = np.searchsorted(self.keys, keys, "right") - low
        starts = np.repeat(ends - self.length + 1, candidate_counts)
        pattern_ids = concat_ranges(low, candidate_counts)
        for position in range(self.length):
            is_match = (
                codes[starts + position]
                == self.codes[self.starts[pattern_ids] + position]
            )
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def items_of(
        self, pattern_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into ``pattern_ids`` with their items, batched as thousands of items may share a pattern."""
        item_counts = (
            self.item_offsets[pattern_ids + 1] - self.item_offsets[pattern_ids]
        )
        boundaries = np.flatnonzero(
            run_start_mask(np.cumsum(item_counts) // _ITEM_BATCH_SIZE)
        )[1:]
        for indices in np.split(np.arange(len(pattern_ids)), boundaries):
            entries = concat_ranges(
                self.item_offsets[pattern_ids[indices]], item_counts[indices]
            )
            yield np.repeat(indices, item_counts[indices]), self.items[entries]

    def _stops(self, codes: np.ndarray, bits: int) -> np.ndarray:
        """Return positions with a zero shift. Words are split into lanes whose cursors advance in one vectorized step."""
        block_size = min(_BLOCK_WORDS, self.length)
        cursors = np.arange(self.length - 1, len(codes), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(codes))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[_block_buckets(codes, cursors, block_size, bits)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)


def _hash_ngrams(codes: np.ndarray, ends: np.ndarray, n_words: int) -> np.ndarray:
    """Hash the n-gram of ``n_words`` words ending at each position in ``ends`` (inclusive)."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(n_words):
        hashes += codes[ends - offset]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _block_buckets(
    codes: np.ndarray, ends: np.ndarray, block_size: int, bits: int
) -> np.ndarray:
    """Return the shift-table bucket of the word block ending at each position in ``ends``."""
    return (_hash_ngrams(codes, ends, block_size) >> np.uint64(64 - bits)).view(
        np.int64
    )


def _window_keys(
    codes: np.ndarray, ends: np.ndarray, length: int, bits: int
) -> np.ndarray:
    """Return a key per window ending at ``ends``: the last block's bucket in the high bits, a prefix hash in the low."""
    block_size = min(_BLOCK_WORDS, length)
    prefix_hashes = splitmix64(
        _hash_ngrams(codes, ends - block_size, length - block_size)
    ) >> np.uint64(bits)
    return _block_buckets(
        codes, ends, block_size, bits
    ) << 64 - bits | prefix_hashes.view(np.int64)


def _tokenize(texts: Texts) -> Words:
    return split_words(texts, ASCII_NON_ALPHANUMERIC, lower=True)


class _Searcher:
    """Search tables for one benchmark partition. Short items get separate tables to keep shift distances large."""

    def __init__(self, items: pa.Table, window: int):
        ids = items["id"].combine_chunks()
        chunks = [*map(_tokenize, iter_chunks(items["text"].combine_chunks()))]
        self.item_ids = pc.unique(ids.drop_null()).sort()
        item_idx = pc.index_in(ids, self.item_ids).fill_null(-1).to_numpy()
        tokens = pa.chunked_array(
            [words.strings() for words in chunks], pa.large_binary()
        ).combine_chunks()
        self.vocabulary = pc.unique(tokens)
        counts = np.concatenate(
            [np.zeros(0, np.int64), *(words.counts for words in chunks)]
        )
        self.tables = list(self._tables(self._codes(tokens), counts, item_idx, window))

    @staticmethod
    def _tables(
        codes: np.ndarray, counts: np.ndarray, item_idx: np.ndarray, window: int
    ) -> Iterator[_Table]:
        lengths = np.minimum(counts, window)
        offsets = lengths_to_offsets(counts)
        for length in distinct(lengths[lengths > 0]):
            selected = np.flatnonzero(lengths == length)
            row_idx, positions = expand_segments(counts[selected] - length + 1)
            yield _Table.build(
                codes,
                offsets[selected][row_idx] + positions,
                int(length),
                item_idx[selected][row_idx],
            )

    def _codes(self, tokens: pa.Array) -> np.ndarray:
        """Encode each token as its 1-based index in the benchmark vocabulary, or 0 if it is out of vocabulary."""
        return (
            pc.index_in(tokens, self.vocabulary).fill_null(-1).to_numpy() + 1
        ).astype(np.uint32)

    def search(self, texts: Texts) -> dict[str, pa.Array]:
        words = _tokenize(texts)
        codes = self._codes(words.strings())
        n_items = len(self.item_ids) + 1
        spans = [np.zeros((3, 0), np.int64)]
        doc_item_pairs = [np.zeros(0, np.int64)]
        for table in self.tables:
            starts, pattern_ids = table.occurrences(codes)
            doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
            ends = starts + table.length
            in_doc = ends <= words.offsets[doc_idx + 1]
            spans.append(
                np.stack(
                    [
                        doc_idx,
                        starts - words.offsets[doc_idx],
                        ends - words.offsets[doc_idx],
                    ]
                )[:, in_doc]
            )
            doc_idx, pattern_ids = np.divmod(
                distinct((doc_idx * len(table.keys) + pattern_ids)[in_doc]),
                len(table.keys),
            )
            for indices, item_idx in table.items_of(pattern_ids):
                doc_item_pairs.append(
                    distinct((doc_idx[indices] * n_items + item_idx)[item_idx >= 0])
                )
        doc_idx, item_idx = np.divmod(distinct(np.concatenate(doc_item_pairs)), n_items)
        return {
            "n_words": words.counts,
            "hit_spans": build_span_list_array(
                *merge_spans(*np.concatenate(spans, axis=1)), texts.size
            ),
            "item_ids": build_list_array(
                doc_idx, self.item_ids.take(item_idx), texts.size
            ),
        }
