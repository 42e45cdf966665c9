"""Test helpers for building small corpora. All texts, addresses, numbers and keys in these tests are synthetic."""

import math
import os
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from buysignal.llm.texts import Texts, iter_chunks
from buysignal.sources.tables import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"

# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "result",
        "row",
        "found",
        "latest",
        "id",
        "digest",
        "owner",
        "packed",
        "winner",
        "order",
        "bucket",
        "offset",
    ),
    *(
        "size",
        "doc",
        "copy",
        "place",
        "token",
        "count",
        "label",
        "Score",
        "kept",
        "spans",
        "shard",
        "a.b",
        "c`d",
    ),
    *("vector", "point", "node", "group", "Code", "whitened"),
)

EDGE_CASE_TEXTS = [None, "", " \t\n\r\x0b\x0c", "x"]
EDGE_CASE_TEXTS += [
    "Ünï çödé 😀 字\u00a0nbsp\u2003em",
    "nul\x00 byte \x00\x00",
    "a\n\nb\n\nb\n",
]
INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 0.0],
    [0.0, -math.inf],
]


def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_sample_rows(table: str) -> list[dict]:
    return pq.read_table(os.path.join(sample_folder(), f"{table}.parquet")).to_pylist()


def generate_prose(
    rng: random.Random,
    n_words: int,
    syllables: str = "ba be ko mi nu ra so ti vu le da fo",
) -> str:
    """Generate lines of synthetic words built from random syllables."""
    choices = syllables.split()
    words = ("".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(n_words))
    return "".join(word + rng.choice("         \n") for word in words).strip()


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions."""
    return create_local_df(
        spark, "doc_id long, text string", zip(ids or range(len(texts)), texts)
    ).repartition(3)


def embeddings(
    spark: SparkSession, vectors: list, ids: list | None = None, kind: str = "double"
) -> DataFrame:
    """Create a DataFrame of ``vec_id`` and ``embedding`` with three partitions."""
    rows = zip(ids or range(len(vectors)), vectors)
    return create_local_df(
        spark, f"vec_id long, embedding array<{kind}>", rows
    ).repartition(3)


def write_embeddings_folder(
    spark: SparkSession, folder: os.PathLike, rows: list[tuple]
) -> str:
    """Write an input folder containing only the embeddings table and return its path."""
    create_local_df(spark, EMBEDDINGS_SCHEMA, rows).coalesce(2).write.parquet(
        f"{folder}/embeddings.parquet"
    )
    return str(folder)


def write_tables_folder(folder: os.PathLike, **tables: list[dict]) -> str:
    """Write the tables as Parquet files in a new input folder and return its path."""
    os.makedirs(folder)
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), f"{folder}/{name}.parquet")
    return str(folder)


def is_held_out(row: dict) -> bool:
    return zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_preserves_columns(df: DataFrame, replaced: tuple[str, ...] = ()) -> None:
    """Assert that column names are unique and conflicting columns are unchanged, except those in ``replaced``."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    for row in df.collect():
        assert all(
            row[name] == "mine"
            for name in CONFLICTING_COLUMNS
            if name.lower() not in replaced
        )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def make_single_chunk(texts: list) -> Texts:
    return next(iter_chunks(pa.array(texts, pa.string()), 2**40))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
