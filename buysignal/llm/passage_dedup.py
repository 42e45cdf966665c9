"""Remove passages that occur in an earlier document, using a distributed merge sort of suffixes.

Each task sorts the suffixes of its own texts and sends a front-coded run to every bucket. Each bucket merges its runs
with longest-common-prefix (LCP) loser trees and scans the merged order for duplicates. Hashes are only used to select
and partition suffixes; passages are compared byte by byte.

With a very large number of buckets, per-bucket runs would be too short to benefit from front coding. In that case the
runs are shuffled in multiple stages, and are merged and repartitioned at each stage.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    octet_length,
    shiftleft,
    when,
    xxhash64,
)

from buysignal.llm import suffix_runs
from buysignal.llm.frames import (
    broadcast_if_small,
    column,
    materialize,
    shuffle_partitions,
    unique_column_name,
    with_struct_fields,
)
from buysignal.llm.texts import (
    iter_chunks,
    lengths_to_offsets,
    segment_sums,
    build_span_list_array,
    merge_spans,
)

_DEDUP_RESULT_SCHEMA = (
    "kept binary, removed_spans array<struct<start: long, end: long>>"
)
_HOT_ANCHORS_PER_BUCKET = 4
_MIN_OCCURRENCES = 8


def find_repeated_spans(
    texts: DataFrame,
    *,
    length: int = 50,
    bucket_bytes: int = 4 * 2**20,
    fan_out: int = 2048,
    probe_share: float = 1 / 128,
) -> DataFrame:
    """Return the byte ranges to remove as rows of ``id``, ``variant``, ``start`` and ``end``. Ranges may overlap.

    ``texts`` has the columns ``id``, ``text`` and ``variant``, a number that distinguishes texts sharing an id.
    Each bucket merges the suffixes of about ``bucket_bytes`` of text and needs roughly fifty times that in memory.
    A ``probe_share`` fraction of the documents is sampled first to detect hot anchors that would skew a bucket.
    ``fan_out`` caps the number of partitions each task writes to. These settings do not affect which bytes are covered.
    """
    if not 2 <= length <= suffix_runs.MAX_LENGTH or fan_out < 2:
        raise ValueError(
            f"length must be between 2 and {suffix_runs.MAX_LENGTH}, and fan_out at least 2"
        )
    texts = texts.select("id", "variant", "text").dropna()
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_buckets = max(
        shuffle_partitions(texts.sparkSession), -(-total_bytes // bucket_bytes)
    )
    n_buckets, first_group_size, *relay_group_sizes = suffix_runs.group_sizes(
        min_buckets, fan_out
    )

    max_hot_anchors = _HOT_ANCHORS_PER_BUCKET * n_buckets
    hot_threshold = max(
        _MIN_OCCURRENCES,
        total_bytes
        * suffix_runs.suffixes_per_byte(length)
        * probe_share
        / max_hot_anchors,
    )
    sampled_counts = texts.sample(probe_share, seed=0).mapInArrow(
        partial(suffix_runs.count_anchors, length=length), "route long, count long"
    )
    hot_counts = (
        sampled_counts.groupBy("route")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= hot_threshold)
    )
    hot_anchors = (
        hot_counts.orderBy(desc("count"), "route")
        .limit(max_hot_anchors)
        .toArrow()["route"]
        .to_numpy()
        .view(np.uint64)
    )

    write_runs = partial(
        suffix_runs.write_runs,
        length=length,
        n_buckets=n_buckets,
        hot=hot_anchors,
        group_size=first_group_size,
    )
    # Routing depends on row order, so sort to keep the shuffle output deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("id", "text")
    runs = sorted_texts.mapInArrow(write_runs, suffix_runs.RUN_SCHEMA).repartitionById(
        n_buckets, "task"
    )
    for group_size in relay_group_sizes:
        relay_runs = partial(
            suffix_runs.relay_runs, length=length, group_size=group_size
        )
        runs = runs.mapInArrow(relay_runs, suffix_runs.RUN_SCHEMA).repartitionById(
            n_buckets, "task"
        )
    return materialize(
        runs.mapInArrow(
            partial(suffix_runs.read_repeats, length=length), suffix_runs.SPAN_SCHEMA
        )
    )


def remove_repeated_passages(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Add ``kept``, the remaining UTF-8 bytes of each text, and ``removed_spans``, the maximal byte ranges removed.

    A byte is removed if it lies in a substring of ``length`` bytes that also occurs in an input document with a
    smaller id. First occurrences and repeats confined to one document are therefore preserved. A removal may split
    a character; use ``make_valid_utf8`` to convert ``kept`` to text. ``options`` are passed to ``find_repeated_spans``.

    Null text is treated as empty. Ids must be integers; rows with a null id are excluded from matching and keep their
    text. Rows that share an id are not deduplicated against each other, and each is evaluated on its own text.
    """
    id_col, variant_col, packed_col = (
        unique_column_name(docs, name) for name in ("owner", "variant", "packed")
    )
    keyed_docs = docs.withColumn(id_col, column(key).cast("long"))
    text_expr = column(text).cast("string")
    # Only duplicate ids need a hash as their variant. All others use zero, which takes no space in the compressed runs.
    duplicate_ids = materialize(
        keyed_docs.groupBy(id_col)
        .agg(count("*").alias(variant_col))
        .filter(col(variant_col) > 1)
    )
    flagged_docs = keyed_docs.join(broadcast_if_small(duplicate_ids), id_col, "left")
    variant_docs = flagged_docs.withColumn(
        variant_col, when(col(variant_col).isNull(), 0).otherwise(xxhash64(text_expr))
    )
    spans = find_repeated_spans(
        variant_docs.select(id_col, variant_col, text_expr).toDF(
            "id", "variant", "text"
        ),
        **options,
    )
    # A document's spans are spread across all buckets, so map-side aggregation before the shuffle would not help.
    grouped_spans = spans.repartition("id", "variant").groupBy("id", "variant")
    spans_per_text = grouped_spans.agg(
        collect_list(shiftleft("start", 32) + col("end"))
    )
    joined = variant_docs.join(
        spans_per_text.toDF(id_col, variant_col, packed_col),
        [id_col, variant_col],
        "left",
    )
    remove_spans_udf = arrow_udf(_cut, _DEDUP_RESULT_SCHEMA).asNondeterministic()
    return with_struct_fields(joined, remove_spans_udf(text_expr, packed_col)).drop(
        id_col, variant_col, packed_col
    )


def _cut(all_texts: pa.Array, all_spans: pa.Array) -> pa.Array:
    results, row_offset = [], 0
    for texts in iter_chunks(all_texts):
        spans = all_spans[row_offset : row_offset + texts.size]
        text_lengths = np.diff(texts.offsets)
        text_indices = np.repeat(
            np.arange(texts.size), spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = np.minimum(
            np.divmod(spans.flatten().to_numpy(), 2**32), text_lengths[text_indices]
        )
        text_indices, starts, ends = merge_spans(
            *(values[starts < ends] for values in (text_indices, starts, ends))
        )
        boundaries = (
            np.stack([starts, ends], axis=1) + texts.offsets[text_indices, None]
        )
        segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(texts.raw))
        kept_bytes = np.frombuffer(texts.raw, np.uint8)[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        n_removed = segment_sums(
            ends - starts, np.searchsorted(text_indices, np.arange(texts.size + 1))
        )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(text_lengths - n_removed).astype(np.int32)),
            pa.py_buffer(kept_bytes),
        ]
        fields = [
            pa.Array.from_buffers(pa.binary(), texts.size, buffers),
            build_span_list_array(text_indices, starts, ends, texts.size),
        ]
        results.append(pa.StructArray.from_arrays(fields, ["kept", "removed_spans"]))
        row_offset += texts.size
    return pa.concat_arrays(results)
