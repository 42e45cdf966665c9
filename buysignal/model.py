"""Logistic regression models for purchase prediction and their gradient descent update rule."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

from buysignal.functions.clock import WINDOW_SECONDS
from buysignal.schemas import FEATURES

# Online learning defaults: learning rate, L2 regularisation strength, and rows per step when sampling.
LEARNING_RATE = 0.05
L2 = 0.01
SAMPLE_SIZE = 5000


class Model(NamedTuple):
    """Logistic regression over ``clicks_in_session`` and ``time_on_page``."""

    w_clicks: float = 0.0
    w_time: float = 0.0
    intercept: float = 0.0

    @property
    def features(self) -> tuple[str, str]:
        return FEATURES

    @property
    def weights(self) -> tuple[float, float]:
        return self.w_clicks, self.w_time

    @property
    def is_finite(self) -> bool:
        """Whether all coefficients are finite, as required for scoring. Only finite models are published."""
        return all(math.isfinite(value) for value in self)

    def moved_to(self, weights: Sequence[float], intercept: float) -> "Model":
        """Return a model with the same features and the given weights and intercept."""
        return Model(*weights, intercept)

    def penalty(self, l2: float) -> float:
        """Compute the L2 regularisation term of the objective. The intercept is not penalised."""
        return l2 / 2 * (self.w_clicks * self.w_clicks + self.w_time * self.w_time)


class LinearModel(NamedTuple):
    """Logistic regression over arbitrary ``features``, with ``weights`` in the same order.

    Feature names are optional in a snapshot. If omitted, the first two weights are for clicks and time on page.
    """

    weights: tuple[float, ...]
    intercept: float
    features: tuple[str, ...] | None = None

    @property
    def is_finite(self) -> bool:
        """Whether all coefficients are non-null and finite, as required for scoring."""
        return all(
            value is not None and math.isfinite(value)
            for value in (*self.weights, self.intercept)
        )

    def moved_to(self, weights: Sequence[float], intercept: float) -> "LinearModel":
        """Return a model with the same features and the given weights and intercept."""
        return self._replace(weights=tuple(weights), intercept=intercept)

    def for_requests(self) -> Model | None:
        """Convert to a ``Model`` by feature name, or return None if a feature is unavailable at request time."""
        weights = dict(zip(self.features, self.weights, strict=True))
        if not weights.keys() <= set(FEATURES):
            return None
        return Model(*(weights.get(name, 0.0) for name in FEATURES), self.intercept)


AnyModel = TypeVar("AnyModel", Model, LinearModel)


class Gradient(NamedTuple):
    """The gradient of the mean log-loss, excluding the L2 penalty."""

    g_clicks: float
    g_time: float
    g_intercept: float


@dataclass(frozen=True)
class LearningConfig:
    """Configuration for online learning.

    Each gradient step uses all feature rows in the batch, or a uniform sample if ``sample_size`` is set. On a cold
    start, the first batch gets a full fit, or a single step from zero weights if ``from_zeros`` is set.
    """

    learning_rate: float = LEARNING_RATE
    l2: float = L2
    window_seconds: int = WINDOW_SECONDS
    sample_size: int | None = None
    seed: int = 0
    from_zeros: bool = False

    def __post_init__(self):
        if not (self.learning_rate > 0 and self.l2 >= 0):
            raise ValueError(
                "the learning rate must be positive and the L2 strength not negative"
            )
        if self.window_seconds < 1 or (
            self.sample_size is not None and self.sample_size < 1
        ):
            raise ValueError("the window and the sample size must be at least 1")

    def step(self, model: AnyModel, gradient: Sequence[float]) -> AnyModel:
        """Apply one gradient descent step. ``gradient`` holds numbers or Spark columns: weights, then intercept."""
        rate, (*g_weights, g_intercept) = self.learning_rate, gradient
        weights = [
            w - rate * (grad + self.l2 * w)
            for w, grad in zip(model.weights, g_weights, strict=True)
        ]
        return model.moved_to(weights, model.intercept - rate * g_intercept)


@dataclass(frozen=True)
class Moments:
    """Count, sum and sum of squares of an integer feature. All are exact, so merging adds no rounding error."""

    count: int = 0
    total: int = 0
    squares: int = 0

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(
            self.count + other.count,
            self.total + other.total,
            self.squares + other.squares,
        )

    @property
    def mean(self) -> float:
        return self.total / self.count

    @property
    def inverse_deviation(self) -> float:
        """The reciprocal of the population standard deviation, or 0 for a constant feature so that it is ignored."""
        scaled_variance = self.count * self.squares - self.total**2
        return self.count / math.sqrt(scaled_variance) if scaled_variance else 0.0


@dataclass(frozen=True)
class Standardisation:
    """Converts models and gradients between standardised and raw feature space to avoid rescaling the data."""

    clicks: Moments = Moments()
    time: Moments = Moments()

    def __add__(self, other: "Standardisation") -> "Standardisation":
        return Standardisation(self.clicks + other.clicks, self.time + other.time)

    def raw_model(self, model: Model) -> Model:
        """Convert a model over standardised features to the equivalent model over raw features."""
        w_clicks = model.w_clicks * self.clicks.inverse_deviation
        w_time = model.w_time * self.time.inverse_deviation
        offset = w_clicks * self.clicks.mean + w_time * self.time.mean
        return Model(w_clicks, w_time, model.intercept - offset)

    def standard_gradient(self, raw_gradient: Gradient) -> Gradient:
        """Convert a gradient from raw to standardised feature space."""
        return Gradient(
            (raw_gradient.g_clicks - self.clicks.mean * raw_gradient.g_intercept)
            * self.clicks.inverse_deviation,
            (raw_gradient.g_time - self.time.mean * raw_gradient.g_intercept)
            * self.time.inverse_deviation,
            raw_gradient.g_intercept,
        )
