"""Session-level purchase propensity and next-action models, scored on a holdout set.

Sessions that start in every fifth window are held out. The training and holdout sets therefore both cover
the whole period, and no session has events in both.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log1p,
    log2,
    max_by,
    pmod,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from buysignal.functions.clock import WINDOW_SECONDS, utc_hour
from buysignal.functions.events import is_action, section
from buysignal.functions.numbers import floor_divide
from buysignal.operators.features import EVENT_ORDER
from buysignal.operators.joins import lookup_join
from buysignal.operators.journeys import session_events
from buysignal.operators.ordered import (
    running_max,
    lowest,
    with_running_aggregates,
    total,
)
from buysignal.schemas import ACTIONS
from buysignal.sources.scratch import materialize

_HOLDOUT_INTERVAL = 5

# Clients can send arbitrary URLs, so sections are hashed into buckets to bound the size of every set and table below.
_SECTION_HASH_BUCKETS = 509
_TOKEN_FEATURES = 4096

# Probabilities are clipped to [_MARGIN, 1 - _MARGIN].
_MARGIN = 1e-9

# Smoothing pseudo-count: the number of examples a context needs to outweigh the prior from its parent context.
_PRIOR_STRENGTH = 60.0
_MAX_DEPTH = 6


def purchase_propensity(events: DataFrame, l2: float = 0.003) -> DataFrame:
    """Return the ``label`` and predicted ``purchase_probability`` for each holdout session.

    Fits a logistic regression on activity volume, sections visited, last step and hour of day. Features use
    only the events before a session's first purchase, to prevent label leakage.
    """
    sessions = materialize(_build_session_inputs(events))
    training = sessions.filter(~col("held_out"))
    holdout = sessions.filter("held_out")
    n_rows, n_positive = training.agg(count("*"), count_if(col("label") == 1)).first()
    if not 0 < n_positive < n_rows:
        base_rate = lit((n_positive + 1) / (n_rows + 2))
        return holdout.select(
            "session_id", "label", base_rate.alias("purchase_probability")
        )

    numeric_columns = [name for name in sessions.columns if name.startswith("log_")]
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="token_features",
            numFeatures=_TOKEN_FEATURES,
            binary=True,
        ),
        VectorAssembler(
            inputCols=[*numeric_columns, "token_features"], outputCol="features"
        ),
        LogisticRegression(
            family="binomial", regParam=l2, standardization=False, maxIter=40
        ),
    ]
    scored = Pipeline(stages=stages).fit(training).transform(holdout)
    probability = least(
        greatest(vector_to_array(col("probability"))[1], lit(_MARGIN)), lit(1 - _MARGIN)
    )
    return scored.select(
        "session_id", "label", probability.alias("purchase_probability")
    )


def next_action_probabilities(events: DataFrame) -> DataFrame:
    """Return the actual ``next_action`` and per-action probabilities for each holdout event that has a successor.

    The model counts transitions in increasingly specific contexts: action, then action and section, then action,
    section and session depth. Each estimate is smoothed towards its parent context to avoid overfitting rare ones.
    """
    examples = materialize(_next_action_examples(events))
    context_columns = ["action", "section", "depth"]
    is_training = ~col("held_out")
    transition_counts = examples.groupBy(*context_columns).agg(
        *(
            count_if(is_training & (col("next_action") == action)).alias(action)
            for action in ACTIONS
        )
    )
    probabilities = dict.fromkeys(ACTIONS, lit(1 / len(ACTIONS)))
    for level, prior_strength in enumerate(
        (len(ACTIONS), _PRIOR_STRENGTH, _PRIOR_STRENGTH), start=1
    ):
        action_counts = {
            action: F.sum(action).over(Window.partitionBy(*context_columns[:level]))
            for action in ACTIONS
        }
        n_examples = sum(action_counts.values())
        probabilities = {
            a: (action_counts[a] + prior_strength * probabilities[a])
            / (n_examples + prior_strength)
            for a in ACTIONS
        }
    model = materialize(
        transition_counts.select(
            *context_columns,
            *(p.alias(f"p_{action}") for action, p in probabilities.items()),
        )
    )
    return lookup_join(
        examples.filter("held_out"), model, context_columns, "model"
    ).select("record_id", "next_action", "model.*")


def _is_held_out(first_second: Column) -> Column:
    return pmod(floor_divide(first_second, WINDOW_SECONDS), lit(_HOLDOUT_INTERVAL)) == 0


def _section_code() -> Column:
    return (
        pmod(xxhash64(section(col("url"))), lit(_SECTION_HASH_BUCKETS))
        .cast("int")
        .alias("section")
    )


def _build_session_inputs(events: DataFrame) -> DataFrame:
    """Build one feature row per session, excluding sessions whose first event is a purchase."""
    steps = (
        session_events(events, "url").withColumn("section", _section_code()).drop("url")
    )
    purchase_count = total(is_action("purchase").cast("int"))
    with_purchase_count = with_running_aggregates(
        steps,
        ["session_id"],
        EVENT_ORDER,
        inclusive=True,
        purchases_so_far=purchase_count,
    )
    is_pre_purchase = col("purchases_so_far") == 0
    event_second = when(is_pre_purchase, unix_seconds("event_time"))
    # Encode each (action, section) pair as one integer. All unknown actions share position 0.
    step_code = (
        coalesce(array_position(lit(list(ACTIONS)), col("action")), lit(0))
        * _SECTION_HASH_BUCKETS
    )
    step_code += col("section")
    browsing_actions = [name for name in ACTIONS if name != "purchase"]
    sessions = with_purchase_count.groupBy("session_id").agg(
        F.max(is_action("purchase").cast("int")).alias("label"),
        F.min(event_second).alias("first_second"),
        log1p(F.max(event_second) - F.min(event_second)).alias("log_seconds"),
        log1p(count_if(is_pre_purchase)).alias("log_events"),
        *(
            log1p(count_if(is_pre_purchase & is_action(name))).alias(f"log_{name}s")
            for name in browsing_actions
        ),
        collect_set(when(is_pre_purchase, step_code)).alias("steps"),
        max_by(step_code, when(is_pre_purchase, struct(*EVENT_ORDER))).alias(
            "last_step"
        ),
    )
    hour = utc_hour(col("first_second"))
    # Purchase behaviour drifts over time, so include an interaction between session size and hour.
    context_tokens = array(
        xxhash64(lit("last"), "last_step"),
        xxhash64(lit("hour"), hour),
        xxhash64(lit("size"), hour, floor("log_clicks")),
    )
    return (
        sessions.dropna(subset="first_second")
        .withColumns(
            {
                "tokens": concat("steps", context_tokens),
                "held_out": _is_held_out(col("first_second")),
            }
        )
        .drop("steps", "last_step")
    )


def _next_action_examples(events: DataFrame) -> DataFrame:
    """Build one example per event that has a successor, with features from only that event and its session history."""
    steps = session_events(events, "url").filter(col("action").isin(*ACTIONS))
    transitions = with_running_aggregates(
        steps.withColumn("section", _section_code()).drop("url"),
        ["session_id"],
        EVENT_ORDER,
        inclusive=False,
        example=running_max(struct(*EVENT_ORDER, "action", "section")),
        started=lowest(col("event_time")),
        n_so_far=total(lit(1)),
    )
    return transitions.dropna(subset="started").select(
        "example.record_id",
        "example.action",
        "example.section",
        least(floor(log2("n_so_far")), lit(_MAX_DEPTH)).alias("depth"),
        col("action").alias("next_action"),
        _is_held_out(unix_seconds("started")).alias("held_out"),
    )
