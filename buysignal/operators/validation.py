"""Validation of external input: posted events, scoring requests and model store commands.

Each validator keeps every row and adds error columns. The caller separates valid from invalid rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from buysignal.functions.events import is_action
from buysignal.functions.json_fields import (
    is_absent,
    is_unreadable,
    json_integer,
    json_number,
    json_string,
    parse_json_integer,
    parse_json_number,
    with_json_array,
    with_json_object,
)
from buysignal.functions.numbers import parse_decimal, parse_integer
from buysignal.schemas import ACTIONS, EVENT_KEYS

# Commands supported by the model store, and parsers for the optional snapshot metadata fields.
_SUPPORTED_COMMANDS = ("save_state", "reset", "ping")
_META_PARSERS = {
    "update_count": json_integer,
    "last_batch_size": json_integer,
    "last_accuracy": json_number,
}


def validate_posts(
    posts: DataFrame,
    actions: Sequence[str] = ACTIONS,
    purchase_needs_amount: bool = False,
) -> DataFrame:
    """Parse the event in ``body`` into typed columns and add ``errors`` and ``accepted``.

    ``errors`` is ``body`` if the payload is not a JSON object, otherwise a comma-separated list of invalid keys.
    Integers and the amount may be quoted, extra keys are ignored, and there are no range checks.
    """
    body = col("_body")
    typed = with_json_object(posts, col("body"), EVENT_KEYS, "_body").withColumns(
        {
            "user_id": parse_json_integer(body["user_id"]),
            "url": json_string(body["url"]),
            "action": json_string(body["action"]),
            "session_id": json_string(body["session_id"]),
            "event_seconds": parse_json_integer(body["timestamp"]),
            "amount": parse_json_number(body["amount"]),
        }
    )
    has_amount = ~is_absent(body["amount"]) | is_unreadable(
        body["amount"], col("body"), "amount"
    )
    requires_valid_amount = has_amount | (
        lit(purchase_needs_amount) & is_action("purchase")
    )
    failure_conditions = {
        "user_id": col("user_id").isNull(),
        "url": col("url").isNull(),
        "action": col("action").isNull() | ~col("action").isin(*actions),
        "session_id": col("session_id").isNull(),
        "timestamp": col("event_seconds").isNull(),
        "amount": col("amount").isNull() & requires_valid_amount,
    }
    errors = when(body.isNull(), "body").otherwise(
        _concat_failed_checks(failure_conditions)
    )
    return (
        typed.withColumn("errors", errors)
        .withColumn("accepted", col("errors") == "")
        .drop("_body")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse the parameters into integer ``clicks`` and ``seconds``, adding an error column for each and ``valid``.

    An error is ``missing``, ``not_integer``, ``out_of_range`` or null. A valid request has at least one click and
    a non-negative time on page.
    """
    parsed = requests.withColumns(
        {
            "clicks": parse_integer(col("clicks_in_session")),
            "seconds": parse_integer(col("time_on_page")),
        }
    )
    return parsed.withColumns(
        {
            "clicks_error": _parameter_error("clicks_in_session", "clicks", minimum=1),
            "time_error": _parameter_error("time_on_page", "seconds", minimum=0),
            "valid": coalesce((col("clicks") >= 1) & (col("seconds") >= 0), lit(False)),
        }
    )


def get_valid_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return ``request_id`` and the given columns for valid requests, deduplicating repeated deliveries."""
    return (
        validate_requests(requests)
        .filter("valid")
        .select("request_id", *columns)
        .distinct()
    )


def request_rejection_reason() -> Column:
    """Format a request's validation errors, e.g. ``clicks_in_session:missing,time_on_page:not_integer``."""
    return concat_ws(
        ",",
        concat(lit("clicks_in_session:"), "clicks_error"),
        concat(lit("time_on_page:"), "time_error"),
    )


def validate_commands(commands: DataFrame) -> DataFrame:
    """Parse each command's snapshot into ``weights``, ``intercept`` and ``meta``, and add ``errors``.

    ``errors`` is ``unknown_command``, lists the invalid arguments of a ``save_state``, or is empty. The snapshot
    is null for commands other than ``save_state``, which is how the store records a reset.
    """
    parsed = with_json_array(commands, col("weights_json"), "_weights")
    parsed = with_json_object(parsed, col("meta_json"), list(_META_PARSERS), "_meta")
    is_save = col("command") == "save_state"
    meta = struct(
        *(parser(col("_meta")[key]).alias(key) for key, parser in _META_PARSERS.items())
    )
    typed = parsed.withColumns(
        {
            "weights": when(is_save, transform("_weights", json_number)),
            "intercept": when(is_save, parse_decimal(col("intercept_text"))),
            "meta": when(is_save & col("_meta").isNotNull(), meta),
        }
    )
    failure_conditions = {
        "unknown_command": ~col("command").isin(*_SUPPORTED_COMMANDS),
        "weights_json": is_save & (col("weights").isNull() | exists("weights", isnull)),
        "intercept_text": is_save & col("intercept").isNull(),
        "meta_json": is_save & col("meta").isNull(),
    }
    return typed.withColumn("errors", _concat_failed_checks(failure_conditions)).drop(
        "_weights", "_meta"
    )


def _concat_failed_checks(failure_conditions: dict[str, Column]) -> Column:
    return concat_ws(
        ",", *(when(condition, name) for name, condition in failure_conditions.items())
    )


def _parameter_error(raw_col: str, parsed_col: str, minimum: int) -> Column:
    return (
        when(col(raw_col).isNull(), "missing")
        .when(col(parsed_col).isNull(), "not_integer")
        .when(col(parsed_col) < minimum, "out_of_range")
    )
