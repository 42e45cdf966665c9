import numpy as np
import pytest

from buysignal.llm import vector_files as files
from buysignal.llm.neighbour_graph import NNDescentConfig, build_index
from buysignal.llm.neighbour_search import nearest_neighbours
from buysignal.llm.vector_codes import encode_vectors, train_codebooks
from buysignal.llm.whitening import fit_whitening, whiten
from buysignal.sources.scratch import scratch_scope
from tests.llm.support import embeddings
from tests.support import collect_sorted_rows

VECTORS = np.random.default_rng(0).normal(size=(40, 8))


@pytest.mark.parametrize("size", [0, 40])
def test_loaded_models_match_fitted_models(spark, tmp_path, size):
    embeddings_df = embeddings(spark, VECTORS[:size].tolist())
    codebooks = train_codebooks(embeddings_df, entries=5, rounds=1)
    whitening = fit_whitening(embeddings_df)
    files.save_codebooks(spark, codebooks, f"{tmp_path}/codes/")
    files.save_whitening(spark, whitening, f"{tmp_path}/white")
    loaded_codebooks = files.load_codebooks(spark, f"{tmp_path}/codes")
    loaded_whitening = files.load_whitening(spark, f"{tmp_path}/white")
    assert (loaded_codebooks.grid, loaded_codebooks.sha256) == (
        codebooks.grid,
        codebooks.sha256,
    )
    assert np.array_equal(loaded_codebooks.entries, codebooks.entries)
    assert (loaded_whitening.explained, loaded_whitening.identity_error) == (
        whitening.explained,
        whitening.identity_error,
    )
    actual_df = whiten(
        encode_vectors(embeddings_df, loaded_codebooks), loaded_whitening
    )
    expected_df = whiten(encode_vectors(embeddings_df, codebooks), whitening)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    with pytest.raises(FileExistsError):
        files.save_whitening(spark, whitening, f"{tmp_path}/codes")
    with pytest.raises(FileNotFoundError, match="no whitening"):
        files.load_whitening(spark, f"{tmp_path}/codes")


def test_saved_index_is_usable_after_scratch_cleanup(spark, tmp_path):
    embeddings_df = embeddings(spark, VECTORS.tolist())
    with scratch_scope():
        files.save_index(
            build_index(embeddings_df, NNDescentConfig(rounds=1)), f"{tmp_path}/index"
        )
    neighbours_df = nearest_neighbours(
        files.load_index(spark, f"{tmp_path}/index"), embeddings_df.filter("vec_id = 0")
    )
    expected_ids = np.argsort(-VECTORS @ VECTORS[0] / np.linalg.norm(VECTORS, axis=1))[
        1:6
    ]
    assert collect_sorted_rows(neighbours_df, "rank", "neighbour_id") == list(
        enumerate(expected_ids.tolist(), 1)
    )
