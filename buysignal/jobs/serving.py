"""Model serving: score valid requests with a purchase probability and quarantine invalid ones with a reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from buysignal.operators.feature_lists import PRIOR_FEATURES, prior_features
from buysignal.operators.features import session_features
from buysignal.operators.scoring import (
    score_validated_requests,
    score_columns,
    with_current_model,
    with_model_in_force,
)
from buysignal.operators.validation import validate_requests, request_rejection_reason
from buysignal.schemas import LIVE_MODEL
from buysignal.sources.commit_table import (
    COMPACT_EVERY,
    CommitTable,
    append_by_condition,
    filter_new_records,
)
from buysignal.sources.model_store import ModelStore
from buysignal.sources.scratch import scratch_scope

_RESPONSE_SCHEMA = "request_id BIGINT, model_ready BOOLEAN, version BIGINT, purchase_probability DOUBLE"
_INVALID_REQUEST_SCHEMA = "request_id BIGINT, model_id STRING, clicks_in_session STRING, time_on_page STRING, reason STRING"


class Serving:
    """Writes responses to ``<output>/answers`` and invalid requests to ``<output>/invalid``.

    Each request is scored with its model's current version or, with ``point_in_time``, the version that was
    active at request time. Point-in-time results are the same regardless of when they are computed.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: ModelStore,
        output: str,
        point_in_time: bool = False,
    ):
        self.output = output
        self.answers = CommitTable(
            spark, f"{output}/answers", _RESPONSE_SCHEMA, COMPACT_EVERY, "request_id"
        )
        self.invalid = CommitTable(
            spark,
            f"{output}/invalid",
            _INVALID_REQUEST_SCHEMA,
            COMPACT_EVERY,
            "request_id",
        )
        self._store = store
        self._with_model = with_model_in_force if point_in_time else with_current_model

    def append(self, requests: DataFrame) -> None:
        """Score requests against the store's current state, skipping any ``request_id`` already processed."""
        new_requests = filter_new_records(
            requests.drop("session_id"), "request_id", self.answers, self.invalid
        )
        with scratch_scope():
            scored = score_validated_requests(
                self._with_model(
                    validate_requests(new_requests), self._store.snapshots()
                )
            )
            append_by_condition(
                scored.withColumn("reason", request_rejection_reason()),
                col("valid"),
                self.answers,
                self.invalid,
            )

    def outcomes(self) -> DataFrame:
        """Return all requests from both tables, with a ``valid`` flag and the response for valid ones."""
        responses = self.answers.read().select(
            "request_id", lit(True).alias("valid"), *self.answers.schema.names[1:]
        )
        rejected = self.invalid.read().select("request_id", lit(False).alias("valid"))
        return responses.unionByName(rejected, allowMissingColumns=True)


def score_archive(
    events: DataFrame, store: ModelStore, output: str, model_id: str = LIVE_MODEL
) -> DataFrame:
    """Score all session windows with a model's current version, append them to ``output`` and return the new commit.

    Rows contain clicks and duration or, if the model needs other inputs, the pre-purchase features it lists.
    """
    head = store.head(model_id)
    if (
        head.model is None
        and head.linear_model
        and set(head.linear_model.features) <= PRIOR_FEATURES.keys()
    ):
        scored = score_columns(
            prior_features(events, head.linear_model.features), head.linear_model
        )
    else:
        scored = score_columns(session_features(events), head.model)
    table = CommitTable(events.sparkSession, output, scored.schema.toNullable().toDDL())
    return table.read_commit(table.append(scored))
