import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from buysignal.llm.exact_gemm import (
    OVERFLOW_DISTANCE,
    exact_dot_products,
    limb_bits,
    nearest_entries,
    split_limbs,
)
from buysignal.llm.queries import embedding_codes
from buysignal.llm.vector_codes import decoded, encode_vectors, train_codebooks
from tests.llm.support import (
    INVALID_VECTORS,
    assert_preserves_columns,
    embeddings,
    write_embeddings_folder,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def nearest(subvector: list[int], codebook: list[list[int]]) -> tuple[int, int]:
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
        for index, centroid in enumerate(codebook)
    )


def reference_quantise(
    vectors: list[list[float]], parts: int = 4, entries: int = 256
) -> tuple[list[tuple], list]:
    """Run Lloyd's algorithm with arbitrary-precision integers and return per-vector (code, error) and the codebooks."""
    subvector_dim = len(vectors[0]) // parts
    subspace_results = []
    codebooks = []
    for start in range(0, parts * subvector_dim, subvector_dim):
        subvectors = [
            [math.floor(1024 * x) for x in vector[start : start + subvector_dim]]
            for vector in vectors
        ]
        codebook = subvectors[:entries]
        for _ in range(4):
            assignments = [nearest(subvector, codebook)[1] for subvector in subvectors]
            for index in set(assignments):
                cluster = [
                    subvector
                    for subvector, assignment in zip(subvectors, assignments)
                    if assignment == index
                ]
                codebook[index] = [
                    sum(values) // len(cluster) for values in zip(*cluster)
                ]
        codebooks.append(codebook)
        subspace_results.append(
            [nearest(subvector, codebook) for subvector in subvectors]
        )
    return [
        (bytes(index for _, index in row), sum(error for error, _ in row))
        for row in zip(*subspace_results)
    ], codebooks


@pytest.mark.parametrize("terms", [1, 2, 16, 17, 4096, 10**6])
def test_limb_dot_product_is_exact_in_float64(terms):
    assert terms * (2 ** limb_bits(terms) - 1) ** 2 < 2**53
    values = np.array([0, -1, 2**62 + 12345, -(2**44) + 1])
    limbs = split_limbs(values, limb_bits(terms))
    reconstructed = sum(
        limb.astype(np.int64) << i * limb_bits(terms) for i, limb in enumerate(limbs)
    )
    assert reconstructed.tolist() == values.tolist()


@settings(deadline=None)
@given(st.integers(1, 62), st.integers(1, 40), st.integers(0, 2**32))
def test_dot_products_match_arbitrary_precision_with_64_bit_wraparound(bits, dim, seed):
    left, right = np.random.default_rng(seed).integers(-(2**bits), 2**bits, (2, 5, dim))
    expected = left.astype(object) @ right.astype(object).T
    assert (
        exact_dot_products(left, right).view(np.uint64).tolist()
        == (expected % 2**64).tolist()
    )


@settings(deadline=None)
@given(st.integers(0, 42), st.integers(0, 42), st.integers(0, 2**32))
def test_finds_first_nearest_centroid_at_any_offset_and_spread(
    offset_bits, spread_bits, seed
):
    points, entries = 2**offset_bits + np.random.default_rng(seed).integers(
        -(2**spread_bits), 2**spread_bits, (2, 9, 3)
    )
    expected = [nearest(point, entries.tolist()) for point in points.tolist()]
    assert list(zip(*nearest_entries(points, entries))) == [
        (index, min(d, OVERFLOW_DISTANCE)) for d, index in expected
    ]


@pytest.mark.parametrize(
    "offset, spread",
    [(0, 0.004), (-3e8, 2.0), (0, 1e5)],
    ids=["ties", "far out", "wide"],
)
def test_codes_match_reference_lloyd_on_rounding_sensitive_inputs(
    spark, offset, spread
):
    vectors = (
        offset + spread * np.random.default_rng(1).normal(size=(120, 6))
    ).tolist()
    vectors += [vectors[3]] * 60
    embeddings_df = embeddings(spark, vectors)
    codebooks = train_codebooks(embeddings_df, parts=2, entries=9)
    expected, expected_codebooks = reference_quantise(vectors, parts=2, entries=9)
    assert codebooks.entries.tolist() == expected_codebooks
    assert [
        row[1:]
        for row in collect_sorted_rows(
            encode_vectors(embeddings_df, codebooks), "vec_id", "code", "error"
        )
    ] == expected


def test_embedding_codes_query_drops_invalid_vectors_and_sums_errors_by_label(
    any_spark, tmp_path
):
    vectors = np.random.default_rng(2).normal(size=(290, 4)).astype(np.float32).tolist()
    labels = [None if i % 3 else i % 7 for i in range(len(vectors))]
    rows = [(vec_id, *row) for vec_id, row in enumerate(zip(vectors, labels))]
    invalid_rows = [(-1 - i, vector, 0) for i, vector in enumerate(INVALID_VECTORS)]
    codes, codebooks = reference_quantise(vectors)
    error_by_label = Counter()
    for label, (_, error) in zip(labels, codes):
        error_by_label[label] += error
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    expected = [
        (vec_id, code.hex(), error, error_by_label[labels[vec_id]], digest)
        for vec_id, (code, error) in enumerate(codes)
    ]
    folder = write_embeddings_folder(any_spark, tmp_path, rows[::-1] + invalid_rows)
    assert collect_sorted_rows(embedding_codes(any_spark, folder)) == expected


def test_edge_case_vectors_round_trip_within_half_quantisation_step(spark):
    vectors = [[0.5, -0.25, 3.0], [], [1.0], [1.0], [2.0] * 5, *INVALID_VECTORS]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, vectors, [7, None, 1, 1, 1, 2, 3, 4, 5, 6])
    )
    codebooks = train_codebooks(embeddings_df, parts=2)
    assert codebooks.entries[0, :, 0].tolist() == [1024, 1024, 2048, 512, 0]
    encoded_df = encode_vectors(embeddings_df, codebooks)
    assert_preserves_columns(encoded_df, replaced=("code",))
    results = encoded_df.select(
        "embedding", "error", decoded(col("code"), codebooks)
    ).collect()
    assert len(results) == 5
    for vector, error, reconstructed in results:
        assert error == 0 and reconstructed == [
            x + 0.5 / 1024 for x in (vector + [0.0] * 6)[:6]
        ]
    assert (
        spark.range(1).select(decoded(lit(None).cast("binary"), codebooks)).first()[0]
        is None
    )


def test_error_is_null_on_int64_overflow_and_out_of_range_component_raises(spark):
    codebooks = train_codebooks(embeddings(spark, [[0.0], [1.0]]), parts=1, rounds=0)
    assert collect_sorted_rows(
        encode_vectors(embeddings(spark, [[1e9]]), codebooks), "code", "error"
    ) == [(b"\x01", None)]
    with pytest.raises(ValueError, match="smaller scale"):
        train_codebooks(embeddings(spark, [[1e30]]))


def test_embedding_codes_query_handles_empty_table(spark, tmp_path):
    result = embedding_codes(spark, write_embeddings_folder(spark, tmp_path, []))
    assert (
        result.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
        and result.isEmpty()
    )
