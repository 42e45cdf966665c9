"""Train the purchase model to convergence, either as a single MLlib model or as one model per group in parallel."""

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    when,
)

from buysignal.functions.clock import WINDOW_SECONDS, hour_start
from buysignal.functions.logistic import is_correct, linear_score, log_loss, margin
from buysignal.functions.numbers import floor_divide, sum_or_zero
from buysignal.model import L2, Model
from buysignal.operators import newton
from buysignal.operators.features import feature_points
from buysignal.operators.gradients import quality_aggregates, weighted_mean
from buysignal.operators.joins import lookup_join
from buysignal.schemas import FEATURES
from buysignal.sources.scratch import materialize, scratch_scope, split_by
from buysignal.sources.tables import create_local_df

# Typical data converges within ten iterations. The higher limit allows for separable or skewed batches.
MAX_ITERATIONS = 200
_TOLERANCE = 1e-10

# Maximum number of feature points to fit in a single task.
MAX_POINTS_PER_TASK = 1_000_000

_GROUP_FIT_SCHEMA = """
    group BIGINT, n_rows BIGINT, n_positive BIGINT, weights ARRAY<DOUBLE>, intercept DOUBLE, objective DOUBLE"""

# Pickle by value so that executors need numpy and pandas but do not need this package installed.
cloudpickle.register_pickle_by_value(newton)


def fit_model(
    df: DataFrame,
    l2: float = 0.0,
    weight_col: str = "n_rows",
    max_iterations: int = MAX_ITERATIONS,
) -> Model:
    """Fit the purchase model by running ``fit_coefficients`` on its two features."""
    weights, intercept = fit_coefficients(df, FEATURES, l2, weight_col, max_iterations)
    return Model(*weights, intercept)


def fit_coefficients(
    df: DataFrame,
    features: Sequence[str],
    l2: float = 0.0,
    weight_col: str = "n_rows",
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[list[float], float]:
    """Fit a logistic regression on weighted rows or feature points and return its weights and intercept.

    The input must contain both classes. The objective matches that of online training: the weighted mean
    log-loss plus ``l2 / 2`` times the squared weights of the unscaled features. Identical rows are aggregated
    first, so the cost of an iteration depends on the number of distinct points rather than the row count.
    """
    input_cols = [f"x{i}" for i in range(len(features))]
    points = (
        df.where(col(weight_col) > 0)
        .groupBy(*features, "label")
        .sum(weight_col)
        .toDF(*input_cols, "label", "weight")
    )
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=l2,
        standardization=False,
        maxIter=max_iterations,
        tol=_TOLERANCE,
    )
    # Materialize the input: MLlib evaluates it several times, and its lineage may include decoding raw messages.
    with scratch_scope():
        model = regression.fit(assembler.transform(materialize(points)))
    return [float(value) for value in model.coefficients], model.intercept


def label_counts(points: DataFrame) -> Row:
    """Return the total (``n_rows``) and positive (``n_positive``) row counts of the feature points."""
    return points.agg(*_count_aggregates()).first()


def fit_report(
    points: DataFrame, model: Model, l2: float = 0.0, weight_col: str = "n_rows"
) -> DataFrame:
    """Return a single row with the counts, model coefficients, ``log_loss``, ``objective`` and per-class metrics."""
    correct = is_correct(col("z"), col("label"))
    scored = points.withColumns(
        {
            "z": margin(model),
            "positives": col("n_rows") * col("label"),
            "negatives": col("n_rows") * (1 - col("label")),
        }
    )
    report = scored.agg(
        *_count_aggregates(),
        *quality_aggregates(weight_col),
        weighted_mean(correct, "positives").alias("recall_rate"),
        weighted_mean(correct, "negatives").alias("specificity"),
    )
    coefficients = {name: lit(value) for name, value in model._asdict().items()}
    return report.withColumns(
        {**coefficients, "objective": col("log_loss") + model.penalty(l2)}
    )


def class_weighted_fit(features: DataFrame, l2: float = L2) -> DataFrame:
    """Fit with balanced class weights. Return one ``fit_report`` row, or no rows if either class is missing."""
    points = materialize(feature_points(features))
    n_rows, n_positive = label_counts(points)
    if not 0 < n_positive < n_rows:
        return (
            fit_report(points, Model()).withColumn("positive_weight", lit(0.0)).limit(0)
        )
    positive_weight = n_rows / (2 * n_positive)
    negative_weight = n_rows / (2 * (n_rows - n_positive))
    class_weight = when(col("label") == 1, positive_weight).otherwise(negative_weight)
    weighted = points.withColumn("weight", col("n_rows") * class_weight)
    report = fit_report(weighted, fit_model(weighted, l2, "weight"), l2, "weight")
    return report.withColumn("positive_weight", lit(positive_weight))


def fit_per_group(points: DataFrame, group_key: Column, l2: Column) -> DataFrame:
    """Fit one purchase model per group with ``fit_coefficients_per_group``, unpacking ``w_clicks`` and ``w_time``."""
    weights = (
        get("weights", i).alias(name) for i, name in enumerate(Model._fields[:-1])
    )
    fits = fit_coefficients_per_group(points, FEATURES, group_key, l2)
    return fits.select(
        "group", "n_rows", "n_positive", *weights, "intercept", "objective"
    )


def fit_coefficients_per_group(
    points: DataFrame,
    features: Sequence[str],
    group_key: Column,
    l2: Column,
    max_task_points: int = MAX_POINTS_PER_TASK,
) -> DataFrame:
    """Fit one L2-regularised model per value of ``group_key``, which must be a non-null integer.

    Returns the counts of every group, plus a model for groups that contain both classes. Group sizes are
    computed first: groups with up to ``max_task_points`` points are fitted in parallel, each within one task,
    and larger groups use distributed MLlib training. Both paths minimise the same ``objective``.
    """
    input_cols = [f"x{i}" for i in range(len(features))]
    feature_exprs = (
        col(feature).cast("double").alias(name)
        for feature, name in zip(features, input_cols)
    )
    train_df = points.select(
        group_key.cast("bigint").alias("group"),
        l2.alias("l2"),
        *feature_exprs,
        "label",
        "n_rows",
    )
    train_df = materialize(train_df)
    large_groups = (
        train_df.groupBy("group")
        .count()
        .where(col("count") > max_task_points)
        .select("group")
    )
    large_fits = []
    if not large_groups.isEmpty():
        with scratch_scope():
            partitions = split_by(
                train_df.join(large_groups, "group", "left_semi"), "group"
            )
            large_fits = [
                (group_id, *_fit_large_group(group_df, input_cols))
                for group_id, group_df in partitions
            ]
    small_groups = train_df.where(
        ~col("group").isin([fit[0] for fit in large_fits])
    ).groupBy("group")
    small_fits = small_groups.applyInPandas(
        lambda pdf: newton.fit_points(pdf, input_cols), _GROUP_FIT_SCHEMA
    )
    return small_fits.union(
        create_local_df(points.sparkSession, _GROUP_FIT_SCHEMA, large_fits)
    )


def hourly_fits(features: DataFrame, l2: float = L2) -> DataFrame:
    """Fit one model per UTC hour, with its counts and objective. The model is null if either class is missing."""
    points = feature_points(features, [hour_start(col("window_start"))])
    return fit_per_group(points, col("hour_start"), lit(l2)).withColumnRenamed(
        "group", "hour_start"
    )


def cross_validate(
    features: DataFrame,
    l2_values: Sequence[float],
    n_folds: int = 5,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Run k-fold cross-validation and return the ``test_log_loss`` for each L2 value and non-empty fold.

    Windows are assigned to folds round-robin, so every fold represents the whole period even if the data drifts.
    """
    fold = pmod(floor_divide(col("window_start"), window_seconds), lit(n_folds)).cast(
        "int"
    )
    points = materialize(feature_points(features, [fold.alias("fold")]))
    candidates = points.select(
        "*", posexplode(lit([float(l2) for l2 in l2_values])).alias("candidate", "l2")
    )

    train_df = candidates.withColumn("held_out", explode(lit(list(range(n_folds)))))
    train_df = train_df.where(col("held_out") != col("fold"))
    models = materialize(
        fit_per_group(train_df, col("candidate") * n_folds + col("held_out"), col("l2"))
    )

    test_df = candidates.withColumn(
        "group", (col("candidate") * n_folds + col("fold")).cast("bigint")
    )
    scored = lookup_join(test_df, models, ["group"], "model").withColumn(
        "z", margin(col("model"))
    )
    results = scored.groupBy("l2", "fold").agg(
        coalesce(F.max("model.n_rows"), lit(0)).alias("n_train"),
        F.sum("n_rows").alias("n_test"),
        *quality_aggregates(),
    )
    return results.select(
        "l2", "fold", "n_train", "n_test", col("log_loss").alias("test_log_loss")
    )


def _fit_large_group(points: DataFrame, input_cols: list[str]) -> tuple:
    n_rows, n_positive, l2 = points.agg(*_count_aggregates(), F.max("l2")).first()
    if not 0 < n_positive < n_rows:
        return n_rows, n_positive, None, None, None
    weights, intercept = fit_coefficients(points, input_cols, l2)
    (loss,) = points.agg(
        weighted_mean(
            log_loss(linear_score(input_cols, weights, intercept), col("label"))
        )
    ).first()
    return (
        n_rows,
        n_positive,
        weights,
        intercept,
        loss + l2 / 2 * sum(weight * weight for weight in weights),
    )


def _count_aggregates() -> list[Column]:
    return [
        sum_or_zero("n_rows").alias("n_rows"),
        sum_or_zero(col("n_rows") * col("label")).alias("n_positive"),
    ]
