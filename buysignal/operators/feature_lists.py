"""Feature list definitions: a model's feature names and the transformation from events to feature rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from buysignal.functions.clock import WINDOW_SECONDS
from buysignal.functions.events import is_action, section
from buysignal.operators.features import (
    EVENT_ORDER,
    SESSION_WINDOW_KEYS,
    prior_span_seconds,
    with_prior_flag,
)
from buysignal.schemas import FEATURES

# Columns used internally by training, which cannot be feature names.
_RESERVED_COLUMNS = {
    "batch_id",
    "label",
    "n_rows",
    "n_used",
    "n_events",
    "n_purchase",
    "n_other",
}


class PrePurchaseStats(NamedTuple):
    """Pre-purchase activity in a session window: ``counts`` per ``event_type_conditions`` key and ``span`` in seconds."""

    counts: dict[str, Column]
    span: Column


def event_type_conditions() -> dict[str, Column]:
    """Return the filter condition for each event type that features count."""
    url = col("url")
    actions = {name: is_action(name) for name in ("click", "view", "scroll")}
    sections = {name: section(url).eqNullSafe(name) for name in ("item", "find")}
    return {
        "any": lit(True),
        **actions,
        "basket": url.eqNullSafe("/basket"),
        **sections,
    }


# Feature definitions shared by training (grouped aggregates) and serving (running aggregates).
PRIOR_FEATURES: dict[str, Callable[[PrePurchaseStats], Column]] = {
    "n_prior": lambda stats: stats.counts["any"],
    "clicks_in_session": lambda stats: stats.counts["click"],
    "time_on_page": lambda stats: stats.span,
    "mean_gap_seconds": lambda stats: stats.span
    / greatest(stats.counts["any"] - 1, lit(1)),
    "saw_basket": lambda stats: (stats.counts["basket"] > 0).cast("int"),
    "n_views": lambda stats: stats.counts["view"],
    "n_scrolls": lambda stats: stats.counts["scroll"],
    "n_on_items": lambda stats: stats.counts["item"],
    "n_on_search": lambda stats: stats.counts["find"],
}


@dataclass(frozen=True)
class FeatureList:
    """A model's feature ``names``, in the same order as its weights.

    ``rows`` takes events with a ``batch_id`` and the window length. It returns rows of ``batch_id``, a 0/1 ``label``
    and the features; rows missing any of these are excluded from training. If it is omitted, the features come from
    ``session_features``. ``reads`` optionally lists the event columns required besides action, session and time.
    """

    names: tuple[str, ...]
    rows: Callable[[DataFrame, int], DataFrame] | None = None
    reads: tuple[str, ...] | None = None

    def __post_init__(self):
        if not self.names or len(set(self.names) - _RESERVED_COLUMNS) < len(self.names):
            raise ValueError(
                f"features need distinct names, and none of {', '.join(sorted(_RESERVED_COLUMNS))}"
            )
        if self.rows is None and not set(self.names) <= set(FEATURES):
            raise ValueError(
                f"features other than {' and '.join(FEATURES)} need a function that makes their rows"
            )

    def may_read(self, column: str) -> bool:
        """Return whether the features may need this additional event column, in which case jobs must not prune it."""
        return self.reads is None or column in self.reads


WINDOW_FEATURES = FeatureList(FEATURES, reads=())


def before_purchase(feature_names: Sequence[str]) -> FeatureList:
    """Build a feature list from any ``PRIOR_FEATURES``, in any order. They exclude the purchase to avoid label leakage."""
    if unknown := [name for name in feature_names if name not in PRIOR_FEATURES]:
        raise ValueError(
            f"unknown features {', '.join(unknown)}; choose from {', '.join(PRIOR_FEATURES)}"
        )

    def build_rows(events: DataFrame, window_seconds: int) -> DataFrame:
        return prior_features(events, feature_names, ["batch_id"], window_seconds)

    return FeatureList(tuple(feature_names), build_rows, ("url", *EVENT_ORDER))


def prior_features(
    events: DataFrame,
    feature_names: Sequence[str],
    group_cols: Sequence[str] = (),
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Compute the named ``PRIOR_FEATURES`` and the ``label`` per session window and ``group_cols``."""
    is_prior = col("is_prior")
    stats = PrePurchaseStats(
        {
            event_type: count_if(is_prior & condition)
            for event_type, condition in event_type_conditions().items()
        },
        prior_span_seconds(is_prior),
    )
    feature_cols = (PRIOR_FEATURES[name](stats).alias(name) for name in feature_names)
    grouped = with_prior_flag(events, group_cols, window_seconds).groupBy(
        *group_cols, *SESSION_WINDOW_KEYS
    )
    return grouped.agg(
        *feature_cols, F.max(is_action("purchase").cast("int")).alias("label")
    )
