import numpy as np
import pytest

from buysignal.llm.vectors import Grid


@pytest.mark.parametrize("exact", [True, False])
def test_add_up_sums_arrays_across_partitions(spark, exact):
    rows = np.random.default_rng(0).integers(-100, 100, (40, 3))
    points_df = spark.createDataFrame(
        [(row.tobytes(),) for row in rows], "point binary"
    ).repartition(3)
    total = Grid(1, 3, rows.dtype).add_up(
        points_df, lambda batch: batch.T @ batch, exact=exact
    )
    assert total.tolist() == (rows.T @ rows).tolist()
