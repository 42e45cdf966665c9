"""Views over the model history, which has one row per snapshot and follows the ``MODEL_SNAPSHOTS`` schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    format_string,
    get,
    inline,
    json_object_keys,
    least,
    lit,
    map_from_arrays,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)

from buysignal.functions.json_text import normalize_json
from buysignal.functions.logistic import margin, sigmoid
from buysignal.functions.numbers import is_finite
from buysignal.model import Model
from buysignal.operators.ordered import running_max, with_running_aggregates
from buysignal.schemas import FEATURES

# Sample feature values (clicks_in_session, time_on_page), ranging from a brief visit to a long session.
PROBE_POINTS = ((1, 2), (3, 4), (5, 6), (7, 8), (10, 12), (15, 16), (20, 22))


def coefficients(snapshots: DataFrame) -> DataFrame:
    """Extract each snapshot's weights into named columns, and set ``model_ready`` if they and the intercept are finite.

    If a snapshot lists its features, weights are resolved by name, and it is not ready if it uses any outside
    ``FEATURES``. ``version`` is the first column, so structs of these columns sort by version.
    """
    (w_clicks, w_time), intercept = (
        _get_feature_weight(name, snapshots) for name in FEATURES
    ), col("intercept")
    return snapshots.select(
        "version",
        "model_id",
        "saved_at",
        (is_finite(w_clicks) & is_finite(w_time) & is_finite(intercept)).alias(
            "model_ready"
        ),
        col("weights").isNull().alias("is_reset"),
        w_clicks.alias("w_clicks"),
        w_time.alias("w_time"),
        intercept,
    )


def filter_usable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the coefficients of the snapshots that are usable for scoring."""
    return coefficients(snapshots).filter("model_ready")


def current(snapshots: DataFrame) -> DataFrame:
    """Return each model's highest version, which may be a reset. Ignores ``saved_at``, as clocks can move backwards."""
    latest = snapshots.groupBy("model_id").agg(
        max_by(struct(*snapshots.columns), "version").alias("newest")
    )
    return latest.select("newest.*")


def current_model(snapshots: DataFrame, model_id: str) -> Model | None:
    """Return the model currently used for scoring, or None if its highest version is missing or unusable."""
    return _get_latest_model(coefficients(snapshots), model_id)


def last_usable_model(snapshots: DataFrame, model_id: str) -> Model | None:
    """Return the highest usable version of a model, even if the model has since been reset."""
    return _get_latest_model(filter_usable_snapshots(snapshots), model_id)


def named_weights(weights: Column, feature_names: Column | None = None) -> Column:
    """Build a map from feature name to weight, pairing by position and truncating to the shorter array."""
    feature_names = coalesce(lit(feature_names), lit(list(FEATURES)))
    n_pairs = least(array_size(weights), array_size(feature_names))
    return map_from_arrays(
        F.slice(feature_names, 1, n_pairs), F.slice(weights, 1, n_pairs)
    )


def model_metrics(
    snapshots: DataFrame, model_ids: DataFrame | None = None
) -> DataFrame:
    """Return the state of every stored model, plus any others listed in the ``model_id`` column of ``model_ids``.

    A model that was reset or never saved has ``model_exists`` false, ``update_count`` 0 and null for all other metrics.
    """
    models = current(snapshots)
    if model_ids is not None:
        models = models.join(
            model_ids.select("model_id").dropna().distinct(), "model_id", "full"
        )
    model_exists = col("weights").isNotNull()
    meta = when(model_exists, col("meta"))
    return models.select(
        "model_id",
        model_exists.alias("model_exists"),
        coalesce(meta["update_count"], lit(0)).alias("update_count"),
        meta["last_accuracy"].alias("last_accuracy"),
        meta["last_batch_size"].alias("last_batch_size"),
        named_weights(
            col("weights"), col("features") if "features" in models.columns else None
        ).alias("weights"),
        when(model_exists, col("intercept")).alias("intercept"),
    )


def export_documents(snapshots: DataFrame) -> DataFrame:
    """Serialize each existing model to ``document``: single-line JSON with exactly the keys weights, intercept and meta.

    Null and non-finite numbers are written as null. If ``meta_json`` is present it is used as the meta, preserving all
    its keys and taking the last value of a duplicate key. Otherwise the non-null counters in ``meta`` are used.
    ``meta_keys`` lists the meta's keys, sorted by code point.
    """
    models = current(snapshots).filter(col("weights").isNotNull())

    def serialize_meta_field(name: str) -> Column:
        value = col("meta")[name]
        return when(value.isNotNull(), concat(lit(f'"{name}":'), _json_number(value)))

    counters_json = concat(
        lit("{"),
        concat_ws(
            ",", *map(serialize_meta_field, models.schema["meta"].dataType.names)
        ),
        lit("}"),
    )
    meta = (
        coalesce(normalize_json(col("meta_json")), counters_json)
        if "meta_json" in models.columns
        else counters_json
    )
    format_args = (
        array_join(transform("weights", _json_number), ","),
        _json_number(col("intercept")),
        "meta_text",
    )
    document = format_string('{"weights":[%s],"intercept":%s,"meta":%s}', *format_args)
    export_columns = {
        "document": document,
        "meta_keys": sort_array(json_object_keys("meta_text")),
    }
    optional_columns = ["features"] if "features" in models.columns else []
    return (
        models.withColumn("meta_text", meta)
        .withColumns(export_columns)
        .select("model_id", *export_columns, *optional_columns)
    )


def weight_drift(snapshots: DataFrame) -> DataFrame:
    """Return each usable snapshot with its coefficient deltas from the previous usable one, even across a reset."""
    delta_columns = zip(Model._fields, ("d_clicks", "d_time", "d_intercept"))
    return _with_previous_snapshot(filter_usable_snapshots(snapshots)).select(
        "model_id",
        "version",
        *Model._fields,
        col("previous.version").alias("previous_version"),
        *(
            (col(name) - col("previous")[name]).alias(delta_name)
            for name, delta_name in delta_columns
        ),
    )


def probe_responses(
    snapshots: DataFrame, probes: Sequence[tuple[int, int]] = PROBE_POINTS
) -> DataFrame:
    """Score each probe point with every snapshot. Unusable snapshots give a probability of 0.0."""
    with_probes = coefficients(snapshots).select("*", _explode_probes(probes))
    probability = when(
        col("model_ready"), sigmoid(margin(struct(*Model._fields)))
    ).otherwise(0.0)
    return with_probes.select(
        "model_id",
        "version",
        *FEATURES,
        "model_ready",
        probability.alias("purchase_probability"),
    )


def response_curves(
    snapshots: DataFrame, probes: Sequence[tuple[int, int]] = PROBE_POINTS
) -> DataFrame:
    """Return each probe point's prediction and its ``change`` after every batch, given a model store's snapshots."""
    updates = _with_previous_snapshot(filter_usable_snapshots(snapshots)).join(
        snapshots.select("version", "batch_id"), "version"
    )
    probability, previous_probability = (
        sigmoid(margin(model)) for model in (struct(*Model._fields), col("previous"))
    )
    return updates.select("*", _explode_probes(probes)).select(
        "batch_id",
        *FEATURES,
        probability.alias("purchase_probability"),
        (probability - previous_probability).alias("change"),
    )


def _json_number(value: Column) -> Column:
    return when(is_finite(value.cast("double")), value.cast("string")).otherwise("null")


def _get_feature_weight(feature: str, snapshots: DataFrame) -> Column:
    weight_by_position = get("weights", FEATURES.index(feature))
    if "features" not in snapshots.columns:
        return weight_by_position
    position = array_position("features", feature).cast("int")
    weight_by_name = when(position > 0, get("weights", position - 1)).otherwise(0.0)
    all_features_supported = (
        array_size(array_except("features", lit(list(FEATURES)))) == 0
    )
    return when(col("features").isNull(), weight_by_position).when(
        all_features_supported, weight_by_name
    )


def _with_previous_snapshot(models: DataFrame) -> DataFrame:
    previous_snapshot = running_max(struct("version", *Model._fields))
    return with_running_aggregates(
        models, ["model_id"], ["version"], inclusive=False, previous=previous_snapshot
    )


def _explode_probes(probes: Sequence[tuple[int, int]]) -> Column:
    points = (
        struct(*(lit(x).cast("bigint").alias(name) for name, x in zip(FEATURES, probe)))
        for probe in probes
    )
    return inline(array(*points))


def _get_latest_model(models: DataFrame, model_id: str) -> Model | None:
    latest = models.filter(col("model_id") == model_id).orderBy(desc("version")).first()
    return (
        Model(*(latest[name] for name in Model._fields))
        if latest and latest.model_ready
        else None
    )
