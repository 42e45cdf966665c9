"""Save and load codebooks, whitening models and neighbour indexes, so they can be fitted once and reused by later jobs.

Each artifact is a directory that is created atomically and never overwritten. All values round-trip exactly, so
stored codes stay valid and new rows are transformed consistently with the original ones.
"""

import json
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from buysignal.llm.neighbour_graph import NeighbourIndex, VectorSpace
from buysignal.llm.vector_codes import Codebooks
from buysignal.llm.vectors import Grid
from buysignal.llm.whitening import ExactMean, Whitening
from buysignal.sources.filesystem import FileSystem


def save_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write codebooks to a new directory."""
    _save_artifact(
        spark,
        path,
        "codebooks",
        {**codebooks._asdict(), "grid": codebooks.grid._asdict()},
    )


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Load codebooks written by ``save_codebooks``, preserving their ``sha256``."""
    metadata = _load_metadata(spark, path, "codebooks")
    grid = _build_grid(**metadata["grid"])
    num_subspaces = len(metadata["entries"])
    return Codebooks(
        grid,
        np.array(metadata["entries"], np.int64).reshape(
            num_subspaces, -1, grid.dimensions // num_subspaces
        ),
    )


def save_whitening(spark: SparkSession, whitening: Whitening, path: str) -> None:
    """Write a whitening model to a new directory."""
    nested_fields = {"grid": whitening.grid._asdict(), "mean": whitening.mean._asdict()}
    _save_artifact(spark, path, "whitening", whitening._asdict() | nested_fields)


def load_whitening(spark: SparkSession, path: str) -> Whitening:
    """Load a whitening model written by ``save_whitening``."""
    metadata = _load_metadata(spark, path, "whitening")
    mean = ExactMean(
        metadata["mean"]["count"],
        *(
            np.array(metadata["mean"][name], np.int64)
            for name in ("whole", "remainder")
        ),
    )
    arrays = {
        name: np.array(metadata[name], np.float64)
        for name in ("components", "variances")
    }
    return Whitening(
        **metadata | arrays | {"grid": _build_grid(**metadata["grid"]), "mean": mean}
    )


def save_index(index: NeighbourIndex, path: str) -> None:
    """Write an index to a new directory. Its tables are copied by the executors, without a shuffle."""
    space = {"dimensions": index.space.dimensions, "dtype": np.dtype(index.space.dtype)}
    metadata = {
        "size": index.size,
        "most_links": index.most_links,
        "shards": index.shards,
        **space,
    }
    _save_artifact(
        index.nodes.sparkSession,
        path,
        "index",
        metadata,
        members=index.members,
        nodes=index.nodes,
    )


def load_index(spark: SparkSession, path: str) -> NeighbourIndex:
    """Load an index written by ``save_index``. Searches read its Parquet files in place."""
    metadata = _load_metadata(spark, path, "index")
    members, nodes = (
        spark.read.parquet(f"{path}/{name}") for name in ("members", "nodes")
    )
    space = VectorSpace(metadata["dimensions"], np.dtype(metadata["dtype"]).type)
    return NeighbourIndex(
        members,
        nodes,
        metadata["size"],
        metadata["most_links"],
        space,
        metadata.get("shards", 1),
    )


def _build_grid(scale: float, dimensions: int, dtype: str) -> Grid:
    return Grid(scale, dimensions, np.dtype(dtype))


def _save_artifact(
    spark: SparkSession,
    path: str,
    artifact_type: str,
    metadata: dict[str, Any],
    **tables: DataFrame,
) -> None:
    fs = FileSystem(spark, path)

    def serialise_numpy(value: np.dtype | np.ndarray | np.generic) -> Any:
        return value.name if isinstance(value, np.dtype) else value.tolist()

    def write(staging_dir: str) -> None:
        for name, table in tables.items():
            table.write.parquet(f"{staging_dir}/{name}")
        fs.write_bytes(
            f"{staging_dir}/{artifact_type}.json",
            json.dumps(metadata, default=serialise_numpy).encode(),
        )

    if not fs.create_once(path.rstrip("/"), write):
        raise FileExistsError(f"{path} exists already")


def _load_metadata(
    spark: SparkSession, path: str, artifact_type: str
) -> dict[str, Any]:
    fs = FileSystem(spark, path)
    metadata_path = f"{path}/{artifact_type}.json"
    if not fs.exists(metadata_path):
        raise FileNotFoundError(f"{path} holds no {artifact_type}")
    return json.loads(fs.read_bytes(metadata_path))
