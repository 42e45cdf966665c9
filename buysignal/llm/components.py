"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from buysignal.llm.frames import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``id`` in a two-column edge list to its ``component``, identified by its smallest ID.

    Edges are directed toward the smaller ID. In each iteration, a vertex keeps only its smallest parent and jumps to
    that parent's parent, while its remaining parents stay connected through new edges. The loop converges when every
    component is a star. It uses only aggregations and equi-joins, so no task holds a vertex's full adjacency list.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("id"), least(src_col, dst_col).alias("parent")
    )
    edges = materialize(edges.filter("id != parent"))
    while True:
        min_parents = materialize(
            edges.groupBy("id").agg(F.min("parent").alias("lowest"))
        )
        joined = materialize(
            edges.join(min_parents, "id").join(
                min_parents.toDF("parent", "grandparent"), "parent", "left"
            )
        )
        if joined.filter("parent != lowest OR grandparent IS NOT NULL").isEmpty():
            return min_parents.toDF("id", "component")
        src = when(col("parent") == col("lowest"), col("id")).otherwise(col("lowest"))
        dst = coalesce("grandparent", "parent")
        next_edges = joined.select(
            greatest(src, dst).alias("id"), least(src, dst).alias("parent")
        )
        edges = materialize(next_edges.filter("id != parent").distinct())
