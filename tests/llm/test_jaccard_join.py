import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buysignal.llm import jaccard_join
from buysignal.llm.components import connected_components
from buysignal.llm.divide_skip import link_similar, merge_skip
from buysignal.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    similarity_classes,
)
from buysignal.llm.link_counts import count_links
from buysignal.llm.queries import near_duplicate_classes
from buysignal.llm.shingles import build_shingle_sets
from buysignal.llm.texts import lengths_to_offsets
from buysignal.sources.tables import create_local_df
from tests.llm import brute_force, support
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose


def collect_components(df) -> dict:
    return {row.doc_id: (row.n_shingles, row.component_id) for row in df.collect()}


def generate_near_duplicates(seed: int) -> list[str]:
    """Repeatedly copy and edit a few base texts and their copies, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [generate_prose(rng, size).split() for size in (12, 60, 60, 150)]
    for _ in range(160):
        variant = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(variant))
            variant[pos : pos + rng.randint(0, 1)] = generate_prose(
                rng, rng.randint(0, 1)
            ).split()
        texts.append(variant)
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@given(
    st.lists(st.sets(st.integers(0, 20), min_size=1), max_size=8),
    st.integers(1, 5),
    st.sets(st.integers(0, 20)),
)
def test_merge_skip_matches_counter(posting_lists, min_count, excluded):
    postings = memoryview(
        np.array(
            [doc_id for doc_ids in posting_lists for doc_id in sorted(doc_ids)],
            np.int64,
        )
    )
    offsets = lengths_to_offsets([len(ids) for ids in posting_lists]).tolist()
    candidate_mask = bytearray(n not in excluded for n in range(21))
    expected = sorted(
        (n, count)
        for n, count in Counter(postings).items()
        if count >= min_count and n not in excluded
    )
    assert (
        list(
            merge_skip(
                postings, list(zip(offsets, offsets[1:])), min_count, candidate_mask
            )
        )
        == expected
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "A", "b", "c", "long-word-1", "long-word-2"])
        ).map(" ".join),
        min_size=1,
    ),
    st.integers(1, 3),
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
)
def test_single_tile_components_match_brute_force(texts, width, threshold):
    shingle_sets = build_shingle_sets(pa.chunked_array([texts], pa.string()), width)
    labels = link_similar(
        shingle_sets, np.arange(len(texts)), np.zeros(len(texts), int), threshold
    )
    expected = brute_force.find_similarity_components(
        dict(enumerate(texts)), width, threshold
    )
    assert dict(enumerate(zip(shingle_sets.sizes, labels))) == expected


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9),
        SimilarityConfig(3, 0.9, 400, 6),
        SimilarityConfig(5, 0.8, 1000, 4),
    ],
    ids=str,
)
def test_components_match_brute_force_regardless_of_tiling(spark, similarity):
    long_text = generate_prose(random.Random(1), 3000)
    texts = [
        *generate_near_duplicates(similarity.words),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "x y",
        "X\nY",
        long_text,
        long_text + " and more",
    ]
    expected = brute_force.find_similarity_components(
        dict(enumerate(texts)), similarity.words, similarity.fraction
    )
    assert (
        collect_components(similarity_classes(documents(spark, texts), similarity))
        == expected
    )


def generate_templated_pages(count: int) -> list[str]:
    """Generate pages from one template with three unique words each, so every pair is just below the threshold."""
    template = [f"word{pos}" for pos in range(100)]
    return [
        " ".join(f"{w}-{page}" if w[4:] in ("20", "50", "80") else w for w in template)
        for page in range(count)
    ]


@pytest.mark.parametrize("others", ["alone", "with a twin", "with their common part"])
def test_tile_assignments_per_templated_page_are_bounded(spark, monkeypatch, others):
    texts, assignment_counts, original_search = (
        generate_templated_pages(240),
        [],
        jaccard_join._search,
    )
    if others == "with a twin":
        texts.append(texts[100] + " more")
    elif others == "with their common part":
        prefix = " ".join(f"word{pos}" for pos in range(92))
        texts = [
            prefix + f" own{page}" + "".join(f" {page}-{n}" for n in range(7))
            for page in range(240)
        ] + [prefix]

    def search_spy(texts, assignments_df, similarity):
        assignment_counts.append(assignments_df.count())
        return original_search(texts, assignments_df, similarity)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    result_df = similarity_classes(
        documents(spark, texts), SimilarityConfig(3, 0.9, tile_documents=8)
    )
    assert collect_components(result_df) == brute_force.find_similarity_components(
        dict(enumerate(texts)), 3, Fraction(9, 10)
    )
    assert sum(assignment_counts) <= (0 if others == "alone" else 3 * len(texts))


def test_links_are_counted_once_regardless_of_tiling(spark):
    texts = [*generate_near_duplicates(0), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    similarity = SimilarityConfig(3, 0.85, 4000, 16)
    texts_by_id = dict(enumerate(texts))
    link_counts = Counter(
        doc_id
        for link in brute_force.find_similar_pairs(texts_by_id, 3, similarity.fraction)[
            1
        ]
        for doc_id in link
    )
    result_df = count_links(
        documents(spark, [*texts, "x", "again", "again"], [*texts_by_id, None, -1, -1]),
        similarity,
    )
    expected = [
        *((doc_id, link_counts[doc_id]) for doc_id in texts_by_id),
        (None, 0),
        (-1, 1),
        (-1, 1),
    ]
    assert Counter((row.doc_id, row.n_links) for row in result_df.collect()) == Counter(
        expected
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(12)]
    long_text = " ".join(f"v{n}" for n in range(200_000))
    texts = [
        " ".join(words[:11]),
        " ".join(words),
        " ".join(words[:9]),
        long_text,
        "a " + long_text,
        long_text[:1_200_000],
    ]
    actual = collect_components(
        similarity_classes(documents(spark, texts), SimilarityConfig(3, 0.9))
    )
    assert [actual[doc_id][1] for doc_id in range(6)] == [0, 0, 2, 3, 3, 5]


def test_connected_components_handles_chain_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(1000), 120)
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *((nodes[60], node) for node in nodes[60:]),
        (nodes[0], nodes[1]),
    ]
    actual = dict(
        connected_components(create_local_df(spark, "a long, b long", edges)).collect()
    )
    assert actual == {
        node: label
        for node, label in brute_force.components(nodes, edges).items()
        if node != label
    }


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_prose(random.Random(3), 80)
    rows = [
        (5, text),
        (2, text + " end"),
        (2, text + " end"),
        (None, text),
        (7, None),
        (8, None),
        (9, "b"),
        (9, "a"),
    ]
    docs = support.with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduplicated_df = drop_near_duplicates(docs)
    support.assert_preserves_columns(deduplicated_df)
    assert Counter(tuple(row[:2]) for row in deduplicated_df.collect()) == Counter(
        [rows[1], *rows[3:6], rows[7]]
    )


def test_handles_empty_input(spark):
    assert (
        similarity_classes(documents(spark, [])).collect()
        == count_links(documents(spark, [])).collect()
        == []
    )


def test_near_duplicate_classes_matches_brute_force(spark):
    texts = {
        row["doc_id"]: row["text"] for row in support.read_sample_rows("documents")
    }
    expected = brute_force.find_similarity_components(texts, 3, Fraction(9, 10))
    assert (
        collect_components(near_duplicate_classes(spark, support.sample_folder()))
        == expected
    )
