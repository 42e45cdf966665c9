"""Monitoring for data drift and training-serving skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    ln,
    map_from_arrays,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from buysignal.functions.clock import HOUR_SECONDS, hour_start
from buysignal.functions.numbers import band_floor, exact, floor_divide, sum_or_zero
from buysignal.model import Gradient, Model
from buysignal.operators.features import feature_points, unpivot_features
from buysignal.operators.gradients import batch_gradients
from buysignal.operators.validation import get_valid_requests
from buysignal.schemas import FEATURES

# Lower bounds of the bins used to compare feature distributions, and of the session size bands.
PSI_BINS = (0, 1, 2, 4, 8, 16, 32, 64, 128, 256)
CLICK_BANDS = (0, 2, 6, 12, 21)


def gradient_alerts(
    points: DataFrame, model: Model, history: int = 5, limit: float = 3.0
) -> DataFrame:
    """Compute the gradient's z-score against the previous ``history`` batches, per trainable batch and coefficient.

    ``deviation`` is in sample standard deviations, and ``alert`` is set when its magnitude exceeds ``limit``.
    All gradients are evaluated with the same model, so any change in them reflects a change in the data.
    """
    gradient_map = map_from_arrays(
        lit([*FEATURES, "intercept"]), array(*Gradient._fields)
    )
    trainable = batch_gradients(points, model).filter(col("skip_reason").isNull())
    gradients = trainable.select(
        "batch_id", explode(gradient_map).alias("coefficient", "gradient")
    )
    trailing_window = (
        Window.partitionBy("coefficient").orderBy("batch_id").rowsBetween(-history, -1)
    )
    diff_from_mean = col("gradient") - avg("gradient").over(trailing_window)
    z_score = try_divide(diff_from_mean, stddev_samp("gradient").over(trailing_window))
    deviations = gradients.withColumn(
        "deviation", when(count("*").over(trailing_window) == history, z_score)
    )
    return deviations.withColumn(
        "alert", coalesce(F.abs("deviation") > limit, lit(False))
    )


def purchase_rate_by_size(
    features: DataFrame, bands: Sequence[int] = CLICK_BANDS
) -> DataFrame:
    """Compute the purchase rate and its hour-over-hour change per UTC hour and click count band."""
    band_low = band_floor(col("clicks_in_session"), bands).alias("band_low")
    rates = features.groupBy(hour_start(col("window_start")), band_low).agg(
        count("*").alias("n_rows"),
        F.sum("label").alias("n_positive"),
        avg("label").alias("purchase_rate"),
    )
    previous_hour = (
        Window.partitionBy("band_low")
        .orderBy("hour_start")
        .rangeBetween(-HOUR_SECONDS, -HOUR_SECONDS)
    )
    return rates.withColumn(
        "rate_change", col("purchase_rate") - F.max("purchase_rate").over(previous_hour)
    )


def population_stability(
    features: DataFrame, requests: DataFrame, bins: Sequence[int] = PSI_BINS
) -> DataFrame:
    """Count training rows and valid requests per feature and bin, and compute the population stability index ``psi``.

    Every bin appears in the output. Add-one smoothing keeps the terms of empty bins finite.
    """
    train_values = features.select(unpivot_features(), lit(1).alias("n_train"))
    valid_requests = get_valid_requests(requests, "clicks", "seconds")
    serve_values = valid_requests.select(
        unpivot_features("clicks", "seconds"), lit(1).alias("n_serve")
    )
    all_bins = features.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(bins))).alias("low")
    )
    values = train_values.unionByName(
        serve_values, allowMissingColumns=True
    ).unionByName(
        all_bins.select(unpivot_features("low", "low")), allowMissingColumns=True
    )
    counts = values.groupBy(
        "feature", band_floor(col("value"), bins).cast("bigint").alias("bin_low")
    ).agg(
        sum_or_zero("n_train").alias("n_train"), sum_or_zero("n_serve").alias("n_serve")
    )
    feature_window = Window.partitionBy("feature")
    train_share, serve_share = (
        (col(name) + 1) / (F.sum(name).over(feature_window) + len(bins))
        for name in ("n_train", "n_serve")
    )
    terms = counts.withColumn(
        "psi_term", (serve_share - train_share) * ln(serve_share / train_share)
    )
    return terms.withColumn("psi", F.sum("psi_term").over(feature_window))


def feature_summary(features: DataFrame) -> DataFrame:
    """Compute counts, mean, standard deviation, range, exact median and feature correlation per label and feature.

    Sums use exact decimals, so a constant feature has a standard deviation of exactly 0 and a null correlation.
    """
    points = feature_points(features).select("*", unpivot_features())
    points = points.withColumn(
        "other", col(FEATURES[0]) + col(FEATURES[1]) - col("value")
    )
    group_window = Window.partitionBy("label", "feature")
    median_rank = floor_divide(F.sum("n_rows").over(group_window) + 1, 2)
    points = points.withColumn(
        "reaches_middle",
        F.sum("n_rows").over(group_window.orderBy("value")) >= median_rank,
    )

    n, value = F.sum("n_rows"), col("value")
    scaled_var = _scaled_covariance("value", "value")
    other_scaled_var = _scaled_covariance("other", "other")
    return points.groupBy("label", "feature").agg(
        n.alias("n_rows"),
        sum_or_zero(when(value == 0, col("n_rows"))).alias("n_zero"),
        (F.sum(value * col("n_rows")) / n).alias("mean_value"),
        sqrt(try_divide(scaled_var, n.cast("double") * (n - 1))).alias("std_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.min(when(col("reaches_middle"), value)).alias("median_value"),
        try_divide(
            _scaled_covariance("value", "other"), sqrt(scaled_var * other_scaled_var)
        ).alias("correlation"),
    )


def _scaled_covariance(x: str, y: str) -> Column:
    """Return the weighted population covariance of two columns, multiplied by the squared total weight."""
    weight = exact("n_rows")
    products = F.sum(weight) * F.sum(weight * exact(x) * exact(y))
    return (products - F.sum(weight * exact(x)) * F.sum(weight * exact(y))).cast(
        "double"
    )
