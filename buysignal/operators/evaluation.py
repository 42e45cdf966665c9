"""Model evaluation metrics on labelled session windows.

Metrics that depend only on features and label are computed on ``feature_points``. Building the features then
dominates the cost, since later window functions and joins run on a table that grows slowly with the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from buysignal.functions.barriers import constant_join_key
from buysignal.functions.clock import WINDOW_SECONDS, hour_start, window_start
from buysignal.functions.logistic import margin, sigmoid
from buysignal.functions.numbers import floor_divide, sum_or_zero
from buysignal.model import Model
from buysignal.operators.features import SESSION_WINDOW_KEYS, feature_points
from buysignal.operators.gradients import quality_aggregates, weighted_mean
from buysignal.operators.ordered import with_running_aggregates, total
from buysignal.operators.ranking import top_n_per_group
from buysignal.operators.scoring import with_model_in_force
from buysignal.operators.snapshots import current, filter_usable_snapshots
from buysignal.schemas import FEATURES
from buysignal.sources.scratch import materialize

# Number of salt values used to spread one model's evaluation points across join keys.
_SALT_BUCKETS = 32


def calibration(features: DataFrame, model: Model, bins: int = 10) -> DataFrame:
    """Compute the mean predicted probability and the observed purchase rate per non-empty probability ``bin``."""
    points = feature_points(features).withColumn("p", sigmoid(margin(model)))
    bin_number = least(floor(col("p") * bins), lit(bins - 1)).cast("int")
    binned = points.groupBy(bin_number.alias("bin")).agg(
        F.sum("n_rows").alias("n_rows"),
        _weighted_count_if(col("label") == 1).alias("n_positive"),
        weighted_mean(col("p")).alias("mean_probability"),
    )
    n_rows = col("n_rows")
    return binned.withColumns(
        {
            "purchase_rate": col("n_positive") / n_rows,
            "share": n_rows / F.sum(n_rows).over(Window.partitionBy()),
        }
    )


def area_under_roc(features: DataFrame, model: Model) -> DataFrame:
    """Compute the exact ``auc`` per UTC hour, plus an overall row with a null ``hour_start``. Ties count as one half.

    Avoids a pairwise join by using the cumulative count of negatives below each distinct margin.
    """
    points = feature_points(features, [hour_start(col("window_start"))])
    rollup_points = points.withColumn(
        "hour_start", explode(array("hour_start", lit(None)))
    )
    margins = rollup_points.groupBy("hour_start", margin(model).alias("z")).agg(
        _weighted_count_if(col("label") == 1).alias("positives"),
        _weighted_count_if(col("label") == 0).alias("negatives"),
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("hour_start").orderBy("z")
    )
    concordant_counts = margins.withColumn(
        "wins", col("positives") * (cumulative_negatives - col("negatives") / 2)
    )
    return concordant_counts.groupBy("hour_start").agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        try_divide(
            F.sum("wins"), F.sum("positives").cast("double") * F.sum("negatives")
        ).alias("auc"),
    )


def threshold_sweep(
    features: DataFrame, model: Model, percents: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1, predicting a purchase above each ``threshold_pct``."""
    points = feature_points(features).withColumn("p", sigmoid(margin(model)))
    # A zero-weight placeholder keeps every threshold in the result even when there are no feature rows.
    placeholder = features.sparkSession.range(0, 1, 1, 1).select(lit(0).alias("n_rows"))
    threshold_points = points.unionByName(
        placeholder, allowMissingColumns=True
    ).withColumn("threshold_pct", explode(lit(list(percents))))
    counts = threshold_points.groupBy("threshold_pct").agg(
        *_confusion_aggregates(col("p") > col("threshold_pct") / 100)
    )
    true_pos = col("true_pos")
    false_pos = col("false_pos")
    false_neg = col("false_neg")
    return counts.withColumns(
        {
            "precision_rate": try_divide(true_pos, true_pos + false_pos),
            "recall_rate": try_divide(true_pos, true_pos + false_neg),
            "f1": try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        }
    )


def cumulative_gains(features: DataFrame, model: Model) -> DataFrame:
    """Compute the positive count, cumulative gain and lift per score ``decile``, highest scores first.

    Ties are broken by window and session, so the deciles are exact even when one score is shared
    by a third of the rows.
    """
    scored = materialize(
        features.select(
            *SESSION_WINDOW_KEYS, "label", (-margin(model)).alias("minus_z")
        )
    )
    n_total = scored.count()
    ranked = with_running_aggregates(
        scored,
        [],
        ["minus_z", *SESSION_WINDOW_KEYS],
        inclusive=False,
        position=total(lit(1)),
    )
    decile = (floor_divide(col("position") * 10, max(n_total, 1)) + 1).cast("int")
    deciles = ranked.groupBy(decile.alias("decile")).agg(
        count("*").alias("n_rows"),
        F.sum("label").alias("n_positive"),
        sigmoid(-F.max("minus_z")).alias("min_probability"),
        sigmoid(-F.min("minus_z")).alias("max_probability"),
    )
    total_positives = F.sum("n_positive").over(Window.partitionBy())
    return deciles.withColumns(
        {
            "cumulative_gain": try_divide(
                F.sum("n_positive").over(Window.orderBy("decile")), total_positives
            ),
            "lift": try_divide(
                col("n_positive") / col("n_rows"), total_positives / max(n_total, 1)
            ),
        }
    )


def top_open_sessions(features: DataFrame, model: Model, n: int = 10) -> DataFrame:
    """Return each window's ``n`` highest-scoring sessions that have a non-null id and no purchase in that window."""
    candidates = features.filter(
        (col("label") == 0) & col("session_id").isNotNull()
    ).withColumn("z", margin(model))
    top_sessions = top_n_per_group(
        candidates, ["window_start"], [desc("z"), asc("session_id")], n
    )
    return top_sessions.select(
        "window_start",
        "place",
        "session_id",
        *FEATURES,
        sigmoid(col("z")).alias("purchase_probability")
    )


def batch_accuracy(points: DataFrame, snapshots: DataFrame, model_id: str) -> DataFrame:
    """Score each batch's ``batch_points`` with the model version that was active when the batch started.

    The version and all metrics except ``n_rows`` are null if that version is not ready or does not exist.
    """
    batch_start = F.min("first_arrival").over(Window.partitionBy("batch_id"))
    keyed_points = points.withColumn("began", batch_start).withColumn(
        "model_id", constant_join_key(model_id)
    )
    model = col("model")
    scored = with_model_in_force(keyed_points, snapshots, "began").withColumn(
        "z", margin(model)
    )
    counts = scored.groupBy(
        "batch_id", when(model.model_ready, model.version).alias("version")
    ).agg(F.sum("n_rows").alias("n_rows"), *_confusion_aggregates(col("z") > 0))
    metrics = {
        name: col(name) for name in ("true_pos", "false_pos", "true_neg", "false_neg")
    }
    metrics["accuracy"] = (col("true_pos") + col("true_neg")) / col("n_rows")
    metric_cols = (
        when(col("version").isNotNull(), value).alias(name)
        for name, value in metrics.items()
    )
    return counts.filter(col("n_rows") > 0).select(
        "batch_id", "n_rows", "version", *metric_cols
    )


def compare_models(features: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Evaluate each model's current version on all feature rows, with its log-loss rank in ``place``."""
    metrics = _evaluate(
        filter_usable_snapshots(current(snapshots)), feature_points(features), on=[]
    ).filter(col("n_rows") > 0)
    # Round losses to twelve decimals to ignore floating-point noise from summation order.
    return metrics.withColumn(
        "place", row_number().over(Window.orderBy(F.round("log_loss", 12), "version"))
    )


def backtest(
    features: DataFrame, snapshots: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Evaluate each usable snapshot on the window after the one in which it was saved."""
    next_window = (
        window_start(unix_seconds("saved_at"), window_seconds) + window_seconds
    )
    models = filter_usable_snapshots(snapshots).withColumn("window_start", next_window)
    return _evaluate(
        models, feature_points(features, ["window_start"]), on=["window_start"]
    )


def _evaluate(models: DataFrame, points: DataFrame, on: list[str]) -> DataFrame:
    """Compute each model's quality metrics on the points that match its ``on`` join keys.

    Points are salted and each model is replicated to every salt bucket, so the join has no hot key and needs
    no broadcast, regardless of the number of models.
    """
    replicated_models = models.withColumn(
        "block", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    # Spark would coalesce these few rows into one task based on byte size, but the cost is in the join fan-out.
    replicated_models = replicated_models.repartition(
        models.sparkSession.sparkContext.defaultParallelism, *on, "block"
    )
    salted_points = points.withColumn(
        "block", pmod(F.hash(*FEATURES), lit(_SALT_BUCKETS))
    )
    scored = replicated_models.join(salted_points, [*on, "block"], "left").withColumn(
        "z", margin(struct(*Model._fields))
    )
    return scored.groupBy("model_id", "version", *on).agg(
        sum_or_zero("n_rows").alias("n_rows"), *quality_aggregates()
    )


def _weighted_count_if(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("n_rows")))


def _confusion_aggregates(predicted: Column) -> list[Column]:
    actual = col("label") == 1
    return [
        _weighted_count_if(predicted & actual).alias("true_pos"),
        _weighted_count_if(predicted & ~actual).alias("false_pos"),
        _weighted_count_if(~predicted & ~actual).alias("true_neg"),
        _weighted_count_if(~predicted & actual).alias("false_neg"),
    ]
