"""Tests that compare sketch-based approximate queries with exact results."""

import json
import math
from bisect import bisect_left, bisect_right

from buysignal.plans import analytics, features
from buysignal.plans.inputs_sql import ARCHIVED_CTE, floor_to
from buysignal.schemas import FEATURES
from tests.brute_force import load_window_features
from tests.support import collect_sorted_rows, runs


@runs(
    analytics.approx_reach,
    analytics.approx_heavy_hitters,
    features.approx_feature_quantiles,
    shops=["empty"],
)
def test_empty_input_returns_no_rows(run):
    assert run.records == []


@runs(analytics.approx_reach)
def test_reach_is_within_three_percent(run):
    counts_sql = "count(*), count(DISTINCT user_id), count(DISTINCT session_id) FROM timed GROUP BY 1, 2"
    exact_table = run.sql(
        f"""WITH {ARCHIVED_CTE} SELECT 'window', window_start, {counts_sql}
            UNION ALL SELECT 'hour', {floor_to("second", 3600)}, {counts_sql}
            UNION ALL SELECT 'all', NULL, {counts_sql}"""
    )
    exact_counts = {row[:2]: row[2:] for row in collect_sorted_rows(exact_table)}
    estimates = {row[:2]: row[2:] for row in collect_sorted_rows(run.result)}
    assert estimates.keys() == exact_counts.keys()
    for period, (n_events, *distinct_counts) in exact_counts.items():
        assert estimates[period][0] == n_events
        assert all(
            abs(approx - exact) <= 0.03 * exact
            for approx, exact in zip(estimates[period][1:], distinct_counts)
        )


@runs(analytics.approx_heavy_hitters)
def test_all_heavy_hitters_are_reported_within_error_bound(run):
    kinds = ("session_id", "user_id", "url")
    selects = (
        f"SELECT '{kind}', {kind}::VARCHAR, count(*) FROM web_events GROUP BY 1, 2"
        for kind in kinds
    )
    exact = {
        (kind, item): count
        for kind, item, count in collect_sorted_rows(
            run.sql(" UNION ALL ".join(selects))
        )
    }
    n_total = sum(exact.values()) // len(kinds)
    reported = {(record["kind"], record["item"]): record for record in run.records}
    assert reported.keys() >= {
        key
        for key, count in exact.items()
        if count >= 0.01 * n_total and key[1] is not None
    }
    for key, record in reported.items():
        assert (
            key[1] is not None
            and record["n_total"] == n_total
            and exact[key] >= 0.005 * n_total
        )
        assert abs(record["approx_events"] - exact[key]) <= 0.001 * n_total


@runs(features.approx_feature_quantiles)
def test_quantiles_are_observed_values_within_rank_error(run):
    features_pdf = load_window_features(run)
    groups = dict(
        iter(features_pdf.groupby([features_pdf.window_start // 3600 * 3600, "label"]))
    )
    assert len(run.records) == len(groups) * len(FEATURES)
    for record in run.records:
        values = sorted(
            groups[record["hour_start"], record["label"]][record["feature"]]
        )
        assert record["n_rows"] == len(values)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = bisect_left(values, record[column]) + 1
            max_rank = bisect_right(values, record[column])
            tolerance = 0.001 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
