"""DuckDB reference SQL for the evaluation queries."""

from buysignal.plans.inputs_sql import (
    BATCH_FEATURES_CTE,
    FEATURES_CTE,
    MARGIN_EXPR,
    MODELS_CTE,
    REQUESTS_CTE,
    SCORED_CTE,
    count_if,
    floor_to,
    log_loss,
    epoch_seconds,
    sigmoid,
)

_HOUR_EXPR = floor_to("window_start", 3600)
_ACCURACY_EXPR = f"avg((({MARGIN_EXPR} > 0) = (label = 1))::INT)"
_RESIDUAL_EXPR = f"({sigmoid(MARGIN_EXPR)} - label)"


def _confusion_aggregates(predicted: str) -> str:
    return f"""
           {count_if(f"{predicted} AND label = 1")} AS true_pos,
           {count_if(f"{predicted} AND label = 0")} AS false_pos,
           {count_if(f"NOT ({predicted}) AND label = 0")} AS true_neg,
           {count_if(f"NOT ({predicted}) AND label = 1")} AS false_neg"""


BATCH_ACCURACY_SQL = f"""
WITH {BATCH_FEATURES_CTE}, {MODELS_CTE},
batches AS (
    SELECT batch_id, (SELECT max(version) FROM models WHERE model_id = 'live' AND saved_at <= began) AS version
    FROM (SELECT batch_id, min(arrived_at) AS began FROM web_events GROUP BY 1)
),
evaluated AS (
    SELECT batch_id, version, {_confusion_aggregates(f"{MARGIN_EXPR} > 0")}, {_ACCURACY_EXPR} AS accuracy
    FROM batch_features JOIN batches USING (batch_id) JOIN models USING (version) WHERE model_ready GROUP BY 1, 2
)
SELECT * FROM (SELECT batch_id, count(*) AS n_rows FROM batch_features GROUP BY 1)
LEFT JOIN evaluated USING (batch_id)"""

MODEL_COMPARISON_SQL = f"""
WITH {FEATURES_CTE}, {MODELS_CTE},
evaluated AS (
    SELECT model_id, version, count(*) AS n_rows, {_ACCURACY_EXPR} AS accuracy, avg({log_loss(MARGIN_EXPR)}) AS log_loss,
           avg({_RESIDUAL_EXPR} * {_RESIDUAL_EXPR}) AS brier
    FROM current_models, features WHERE model_ready GROUP BY 1, 2
)
SELECT *, row_number() OVER (ORDER BY round(log_loss, 12), version)::INT AS place FROM evaluated"""

BACKTEST_SQL = f"""
WITH {FEATURES_CTE}, {MODELS_CTE},
tested AS (SELECT *, {floor_to(epoch_seconds("saved_at"), 300)} + 300 AS window_start FROM models WHERE model_ready)
SELECT model_id, version, window_start, count(label) AS n_rows, {_ACCURACY_EXPR} AS accuracy,
       avg({log_loss(MARGIN_EXPR)}) AS log_loss
FROM tested LEFT JOIN features USING (window_start) GROUP BY 1, 2, 3"""

CALIBRATION_SQL = f"""
WITH {SCORED_CTE}
SELECT least(9, floor(10 * p))::INT AS bin, count(*) AS n_rows, {count_if("label = 1")} AS n_positive,
       avg(p) AS mean_probability, avg(label) AS purchase_rate, count(*) / (SELECT count(*) FROM scored) AS share
FROM scored GROUP BY 1"""

AUC_SQL = f"""
WITH {SCORED_CTE},
scopes AS (SELECT {_HOUR_EXPR} AS hour_start, z, label FROM scored UNION ALL SELECT NULL, z, label FROM scored),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY hour_start ORDER BY z)
              + (count(*) OVER (PARTITION BY hour_start, z) - 1) / 2 AS mid_rank
    FROM scopes
)
SELECT hour_start, {count_if("label = 1")} AS n_positive, {count_if("label = 0")} AS n_negative,
       (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY 1"""

THRESHOLD_SWEEP_SQL = f"""
WITH {SCORED_CTE},
counted AS (
    SELECT threshold_pct::INT AS threshold_pct, {_confusion_aggregates("p > threshold_pct / 100")}
    FROM (SELECT threshold_pct FROM range(5, 100, 5) thresholds(threshold_pct), live) LEFT JOIN scored ON true
    GROUP BY 1
)
SELECT *, true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate,
       2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0) AS f1
FROM counted"""

GAINS_SQL = f"""
WITH {SCORED_CTE},
placed AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY z DESC, window_start, session_id NULLS FIRST) - 1)
              // count(*) OVER () + 1 AS decile
    FROM scored
),
deciles AS (
    SELECT decile::INT AS decile, count(*) AS n_rows, {count_if("label = 1")} AS n_positive,
           min(p) AS min_probability, max(p) AS max_probability
    FROM placed GROUP BY 1
)
SELECT *, sum(n_positive) OVER (ORDER BY decile) / nullif(sum(n_positive) OVER (), 0) AS cumulative_gain,
       (n_positive / n_rows) / nullif(sum(n_positive) OVER () / sum(n_rows) OVER (), 0) AS lift
FROM deciles"""

GRADIENT_ALERTS_SQL = f"""
WITH {BATCH_FEATURES_CTE}, {MODELS_CTE},
errors AS (SELECT *, {_RESIDUAL_EXPR} AS e FROM batch_features JOIN trainable USING (batch_id), live),
gradients AS (
    SELECT batch_id, 'clicks_in_session' AS coefficient, avg(e * clicks_in_session) AS gradient FROM errors GROUP BY 1
    UNION ALL SELECT batch_id, 'time_on_page', avg(e * time_on_page) FROM errors GROUP BY 1
    UNION ALL SELECT batch_id, 'intercept', avg(e) FROM errors GROUP BY 1
),
compared AS (
    SELECT *, CASE WHEN count(*) OVER recent = 5
                   THEN (gradient - avg(gradient) OVER recent) / nullif(stddev_samp(gradient) OVER recent, 0)
              END AS deviation
    FROM gradients
    WINDOW recent AS (PARTITION BY coefficient ORDER BY batch_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(abs(deviation) > 3, false) AS alert FROM compared"""

PURCHASE_RATE_BY_SIZE_SQL = f"""
WITH {FEATURES_CTE},
rates AS (
    SELECT {_HOUR_EXPR} AS hour_start,
           (SELECT max(low) FROM unnest([0, 2, 6, 12, 21]) bands(low) WHERE low <= clicks_in_session) AS band_low,
           count(*) AS n_rows, {count_if("label = 1")} AS n_positive, avg(label) AS purchase_rate
    FROM features GROUP BY 1, 2
)
SELECT a.*, a.purchase_rate - b.purchase_rate AS rate_change
FROM rates a LEFT JOIN rates b ON a.band_low = b.band_low AND b.hour_start = a.hour_start - 3600"""

POPULATION_STABILITY_SQL = f"""
WITH {BATCH_FEATURES_CTE}, {REQUESTS_CTE},
bins AS (
    SELECT bin_low::BIGINT AS bin_low, lead(bin_low) OVER (ORDER BY bin_low) AS bin_end
    FROM unnest([0, 1, 2, 4, 8, 16, 32, 64, 128, 256]) lows(bin_low)
),
observed AS (
    SELECT 'clicks_in_session' AS feature, 'train' AS side, clicks_in_session AS value FROM batch_features
    UNION ALL SELECT 'time_on_page', 'train', time_on_page FROM batch_features
    UNION ALL SELECT 'clicks_in_session', 'serve', clicks FROM requests WHERE valid
    UNION ALL SELECT 'time_on_page', 'serve', seconds FROM requests WHERE valid
),
counted AS (
    SELECT grid.feature, bin_low, {count_if("side = 'train'")} AS n_train, {count_if("side = 'serve'")} AS n_serve
    FROM (SELECT * FROM bins, unnest(['clicks_in_session', 'time_on_page']) names(feature)) grid
    LEFT JOIN observed o ON o.feature = grid.feature AND value >= bin_low AND coalesce(value < bin_end, true)
    GROUP BY 1, 2
),
terms AS (
    SELECT feature, bin_low, n_train, n_serve, (s - t) * ln(s / t) AS psi_term
    FROM (
        SELECT *, (n_train + 1) / ((SELECT count(*) FROM batch_features) + 10) AS t,
               (n_serve + 1) / ((SELECT count(*) FROM requests WHERE valid) + 10) AS s
        FROM counted
    )
)
SELECT *, sum(psi_term) OVER (PARTITION BY feature) AS psi FROM terms"""
