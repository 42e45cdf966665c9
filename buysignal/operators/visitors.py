"""Identity resolution: group user ids linked transitively by shared sessions (e.g. after a login) into visitors.

Null or empty session ids create no links and are not counted as sessions. Events without a user id are excluded.
Joins on skewed keys use ``lookup_join``, so a session or visitor with thousands of users does not overload a task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    nullif,
    struct,
    xxhash64,
)

from buysignal.functions.events import has, is_action
from buysignal.operators.joins import lookup_join
from buysignal.sources.scratch import materialize

_COUNT_COLUMNS = ("n_sessions", "n_events", "n_clicks", "n_purchases")


def user_sessions(events: DataFrame) -> DataFrame:
    """Count events per user and session. Each session counts only toward ``first_user``, its minimum user id."""
    session_id = nullif("session_id", lit("")).alias("session_id")
    user_session_counts = materialize(
        events.filter(has("user_id"))
        .groupBy("user_id", session_id)
        .agg(
            count("*").alias("n_events"),
            count_if(is_action("click")).alias("n_clicks"),
            count_if(is_action("purchase")).alias("n_purchases"),
        )
    )
    sessions = user_session_counts.groupBy("session_id").agg(
        F.min("user_id").alias("first"), F.max("user_id").alias("last")
    )
    shared_sessions = materialize(sessions.filter("first < last").drop("last"))
    joined = lookup_join(
        user_session_counts, shared_sessions, ["session_id"], "shared"
    ).withColumn("first_user", least("shared.first", "user_id"))
    is_session_owner = has("session_id") & (col("first_user") == col("user_id"))
    return joined.withColumn("n_sessions", is_session_owner.cast("bigint")).select(
        "user_id", "first_user", *_COUNT_COLUMNS
    )


def resolve_visitors(edges: DataFrame) -> DataFrame:
    """Map each ``user_id`` in an edge list to its ``visitor_id``, the minimum id in its connected component.

    Uses randomised contraction: each iteration maps every vertex to the one with the lowest hash among itself and its
    neighbours. This removes a constant fraction of vertices on average, and fully contracted components drop out.
    Iterations are logarithmic in the largest component's size; only the first reads all edges (Boegeholz et al., 2020).
    """
    edges = edges.toDF("id", "other").selectExpr(
        "stack(2, id, other, other, id) AS (id, other)"
    )
    mappings = []
    while True:
        edges = materialize(edges.distinct())
        if mappings and edges.isEmpty():
            break
        priorities = (
            struct(xxhash64(endpoint, lit(len(mappings))), col(endpoint).alias("id"))
            for endpoint in edges.columns
        )
        mappings.append(
            materialize(
                edges.groupBy("id").agg(F.min(least(*priorities))["id"].alias("group"))
            )
        )
        not_self_loop = col("id") != col("other")
        edges = _remap_ids(
            _remap_ids(edges.filter(not_self_loop), "id", mappings[-1]),
            "other",
            mappings[-1],
        ).filter(not_self_loop)

    components = mappings.pop()
    while mappings:
        components = materialize(_remap_ids(mappings.pop(), "group", components))
    min_ids = (
        components.groupBy("group")
        .agg(F.min("id"))
        .toDF("id", "group")
        .filter("id != `group`")
    )
    return _remap_ids(components, "group", materialize(min_ids)).toDF(
        "user_id", "visitor_id"
    )


def visitor_totals(sessions: DataFrame, visitors: DataFrame) -> DataFrame:
    """Return each user from ``user_sessions`` with its ``visitor_id`` and visitor-level user, session and event counts."""
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    user_totals = materialize(
        sessions.groupBy("user_id").agg(*sum_exprs).join(visitors, "user_id")
    )
    totals = user_totals.groupBy("visitor_id").agg(
        count("*").alias("n_users"), *sum_exprs
    )
    joined = lookup_join(
        user_totals, materialize(totals.filter("n_users > 1")), ["visitor_id"], "joint"
    )
    fallbacks = {"n_users": lit(1), **{name: col(name) for name in _COUNT_COLUMNS}}
    return joined.select(
        "user_id",
        "visitor_id",
        *(coalesce(f"joint.{name}", fallbacks[name]).alias(name) for name in fallbacks),
    )


def _remap_ids(df: DataFrame, id_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each id in ``id_col`` with its ``group`` from ``mapping``, leaving unmatched ids unchanged."""
    joined = lookup_join(df, mapping.toDF(id_col, "target"), [id_col], "move")
    return joined.withColumn(id_col, coalesce("move.target", id_col)).drop("move")
