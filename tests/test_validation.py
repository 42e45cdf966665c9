"""Tests for validation of posts, requests and commands. All invalid inputs are synthetic."""

import json

from buysignal.operators.validation import (
    validate_commands,
    validate_posts,
    validate_requests,
    request_rejection_reason,
)
from buysignal.schemas import MODEL_COMMANDS
from buysignal.sources.tables import create_local_df
from tests.support import (
    get_physical_plan,
    request,
    make_requests_df,
    collect_sorted_rows,
)

_CLICK = {
    "user_id": 42,
    "url": "/start",
    "action": "click",
    "session_id": "s",
    "timestamp": 1721000000,
}


def make_post_body(**overrides) -> str:
    return json.dumps(
        {key: value for key, value in (_CLICK | overrides).items() if value is not ...}
    )


def collect_validation_results(
    spark, bodies: list[str | None], column: str = "errors", **rules
) -> list:
    posts_df = create_local_df(
        spark, "request_id BIGINT, body STRING", enumerate(bodies)
    )
    return [
        value
        for _, value in collect_sorted_rows(
            validate_posts(posts_df, **rules), "request_id", column
        )
    ]


def test_post_validation_reports_all_invalid_fields(spark):
    cases = {
        make_post_body(): "",
        make_post_body(action="purchase"): "",
        make_post_body(url="", amount=-1, device={"kind": "phone"}): "",
        make_post_body(action="Click"): "action",
        make_post_body(action=5, session_id=5): "action,session_id",
        make_post_body(user_id=..., url=None): "user_id,url",
        make_post_body(timestamp="soon", amount="1,5"): "timestamp,amount",
        make_post_body(amount=True): "amount",
        make_post_body(amount="NaN"): "amount",
        make_post_body().replace("}", ', "amount": {"a": 1, "a": 2}}'): "amount",
        make_post_body().replace("}", ', "amount": [{"a": 1, "a": 2}]}'): "amount",
        make_post_body().replace("}", ', "device": {"amount": 1, "amount": 2}}'): "",
        make_post_body(amount=None, device={}): "",
        make_post_body(user_id="@").replace('"@"', "1e-400"): "user_id",
        make_post_body().replace("}", ', "amount": 1e999}'): "amount",
        make_post_body().replace("user_id", "User_id"): "user_id",
        "{}": "user_id,url,action,session_id,timestamp",
        "{bad": "body",
        "[1]": "body",
        None: "body",
    }
    assert collect_validation_results(spark, list(cases)) == list(cases.values())


def test_integers_may_be_quoted_or_have_zero_fractional_part(spark):
    cases = {
        "7": 7,
        '"7"': 7,
        "7.0": 7,
        "700e-2": None,
        "1e-400": None,
        "7." + "0" * 40 + "1": None,
        "9007199254740993e0": None,
        "9007199254740993.0": 9007199254740993,
        '"-7"': -7,
        "3000000000": 3000000000,
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "9223372036854775808e0": None,
        "7.5": None,
        "75e-1": None,
        '"7.5"': None,
        '"7d"': None,
        "true": None,
    }
    bodies = [make_post_body(user_id="@").replace('"@"', literal) for literal in cases]
    assert collect_validation_results(spark, bodies, "user_id") == list(cases.values())


def test_parser_limits_apply_to_ignored_keys(spark):
    extra_values = [
        "1" * 900,
        "[" * 900 + "]" * 900,
        "1" * 1200,
        "[" * 1100 + "]" * 1100,
    ]
    assert collect_validation_results(
        spark,
        [make_post_body(extra="@").replace('"@"', value) for value in extra_values],
    ) == ["", "", "body", "body"]


def test_amount_rule_and_allowed_actions_are_configurable(spark):
    bodies = [
        make_post_body(action="purchase"),
        make_post_body(action="purchase", amount=None),
        make_post_body(action="purchase", amount=0),
        make_post_body(),
    ]
    assert collect_validation_results(spark, bodies, purchase_needs_amount=True) == [
        "amount",
        "amount",
        "",
        "",
    ]
    assert collect_validation_results(
        spark, [make_post_body(action="signup"), make_post_body()], actions=["signup"]
    ) == ["", "action"]


def test_filter_on_validation_result_does_not_reparse_body(spark, tmp_path):
    create_local_df(spark, "body STRING", [(make_post_body(),)]).write.parquet(
        str(tmp_path / "posts")
    )
    accepted_df = validate_posts(spark.read.parquet(str(tmp_path / "posts"))).filter(
        "accepted"
    )
    assert get_physical_plan(accepted_df).count("from_json") == 1


def test_request_validation_reports_rejection_reason_per_parameter(spark):
    cases = {
        ("1", "0"): (1, 0, ""),
        (" +5 ", "-0.00"): (5, 0, ""),
        ("0", "-1"): (
            0,
            -1,
            "clicks_in_session:out_of_range,time_on_page:out_of_range",
        ),
        (None, ""): (None, None, "clicks_in_session:missing,time_on_page:not_integer"),
        ("1", "2\n"): (1, None, "time_on_page:not_integer"),
        ("７", "2"): (None, 2, "clicks_in_session:not_integer"),
        ("9223372036854775808", "2."): (
            None,
            None,
            "clicks_in_session:not_integer,time_on_page:not_integer",
        ),
    }
    validated_df = validate_requests(
        make_requests_df(
            spark, (request(request_id, *case) for request_id, case in enumerate(cases))
        )
    )
    rows = collect_sorted_rows(
        validated_df.select(
            "request_id", "clicks", "seconds", request_rejection_reason(), "valid"
        )
    )
    assert [row[1:] for row in rows] == [
        (*expected, expected[2] == "") for expected in cases.values()
    ]


def test_command_validation_reports_invalid_arguments(spark):
    cases = {
        ("save_state", "[1, -2.5e-1]", "0.5", "{}"): "",
        ("save_state", "[]", "-1", '{"note": "by hand"}'): "",
        (
            "save_state",
            "[1, null]",
            "nan",
            "[]",
        ): "weights_json,intercept_text,meta_json",
        ("save_state", '["1"]', "1", "{}"): "weights_json",
        ("save_state", "[1], [2]", "1", "{}"): "weights_json",
        ("save_state", None, None, None): "weights_json,intercept_text,meta_json",
        ("reset", "junk", None, None): "",
        ("ping", None, None, None): "",
        ("Reset", None, None, None): "unknown_command",
    }
    commands_df = create_local_df(
        spark,
        MODEL_COMMANDS,
        ((command_id, None, "m", *case) for command_id, case in enumerate(cases)),
    )
    assert [
        errors
        for _, errors in collect_sorted_rows(
            validate_commands(commands_df), "command_id", "errors"
        )
    ] == list(cases.values())
