"""The classifier reports in DuckDB SQL."""

from tickloom.plans.inputs_sql import RANGE_BARS, SERIES_WINDOW

_CASES_CTE = f"""{RANGE_BARS}, scored AS (
    SELECT *, (move > 0)::INT AS label, ((p_up > 0.5) = (move > 0))::INT AS hit,
           round(100 * abs(p_up - 0.5), 6) AS confidence
    FROM classifier_scores JOIN (SELECT symbol, bar_no, close, lead(close, 10) {SERIES_WINDOW} - close AS move FROM bars)
    USING (symbol, bar_no) WHERE p_up IS NOT NULL AND move IS NOT NULL),
cases AS (SELECT * FROM scored WHERE move != 0)"""

_EDGE = "(sum(hit) - greatest(sum(label), sum(1 - label))) / count(*)"

CLASSIFIER_SCORECARD = f"""
WITH {_CASES_CTE}, ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM cases WINDOW by_score AS (PARTITION BY symbol, experiment, trial, stage ORDER BY p_up))
SELECT symbol, experiment, trial, stage, count(*) AS n, avg(label) AS base_rate, avg(p_up) AS mean_score,
       (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc,
       avg(hit) AS accuracy, {_EDGE} AS edge, avg((p_up - label) ^ 2) AS brier,
       base_rate * (1 - base_rate) AS brier_constant, greatest(1, n // 10) AS n_eff,
       sqrt(0.25 / n_eff) AS standard_error
FROM ranked GROUP BY symbol, experiment, trial, stage"""

FEATURE_SET_AUC_GAIN = f"""
SELECT *, auc - max(auc) FILTER (experiment = 'price') OVER (PARTITION BY symbol) AS gain,
       coalesce(gain >= 0.005, false) AS keep
FROM (SELECT symbol, experiment, count(auc) AS trials, avg(auc) AS auc
      FROM ({CLASSIFIER_SCORECARD}) WHERE stage = 'validation' GROUP BY ALL)"""

_CALIBRATION = """
SELECT *, n >= 20 AS enough, sum(n * abs(mean_score - hit_rate)) OVER model / sum(n) OVER model AS ece
FROM (SELECT symbol, experiment, trial, bin, count(*) AS n, avg(p_up) AS mean_score, avg(label) AS hit_rate
      FROM binned GROUP BY ALL)
WINDOW model AS (PARTITION BY symbol, experiment, trial)"""

SCORE_CALIBRATION = f"""
WITH {_CASES_CTE}, binned AS (SELECT *, least(9, floor(10 * p_up))::INT AS bin FROM cases) {_CALIBRATION}"""

SCORE_DECILES = f"""
WITH {_CASES_CTE}, cuts AS (
    SELECT symbol, experiment, trial, quantile_cont(p_up, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
    FROM cases GROUP BY ALL),
binned AS (
    SELECT *, len([edge FOR edge IN edges IF p_up > round(edge, 9)])::INT AS bin
    FROM cases JOIN cuts USING (symbol, experiment, trial)) {_CALIBRATION}"""

ACCURACY_SLICES = f"""
WITH {_CASES_CTE}, numbered AS (
    SELECT *, row_number() OVER (model ORDER BY bar_no) - 1 AS number, count(*) OVER model AS total
    FROM cases WINDOW model AS (PARTITION BY symbol, experiment, trial)),
members AS (
    SELECT *, 'confidence' AS slice, list_max([b FOR b IN [0, 2, 5, 10, 20] IF b <= confidence]) AS bucket FROM numbered
    UNION ALL SELECT *, 'half', if(number < total // 2, 1, 2) FROM numbered
    UNION ALL SELECT *, 'stride', unnest([b FOR b IN [1, 5, 15, 30, 60] IF number % b = 0]) FROM numbered)
SELECT symbol, experiment, trial, slice, bucket, count(*) AS n, avg(label) AS base_rate, avg(hit) AS accuracy,
       {_EDGE} AS edge, 1.96 * sqrt(0.25 / (n // 10)) AS margin_95
FROM members GROUP BY symbol, experiment, trial, slice, bucket HAVING n >= 20"""

EXPECTED_VALUE = f"""
WITH {_CASES_CTE}, gains AS (
    SELECT *, if(confidence >= threshold_pct - 50, if(p_up > 0.5, 1, -1) * round_even(move / tick_size, 0),
               NULL) AS gain
    FROM (SELECT *, unnest([50, 60, 70]) AS threshold_pct FROM scored JOIN instruments USING (symbol)))
SELECT symbol, experiment, trial, threshold_pct, count(gain) AS trades, avg((gain > 0)::INT) AS accuracy,
       avg(gain - 2) AS mean_net_ticks, coalesce(sum(gain - 2), 0)::BIGINT AS total_net_ticks
FROM gains GROUP BY ALL"""

FOLD_VERDICT = f"""
WITH {_CASES_CTE}, results AS (
    SELECT symbol, experiment, trial, fold, {_EDGE} AS edge, avg(if(p_up > 0.5, 100, -100) * move / close) - 0.01 AS ev
    FROM cases GROUP BY ALL),
verdicts AS (
    SELECT symbol, experiment, count(*) AS results, count(*) FILTER (edge > 0) AS positive_results,
           avg(edge) AS mean_edge, min(edge) AS worst_edge, stddev_samp(edge) AS sd_edge, avg(ev) AS mean_ev,
           bool_and(edge > 0 AND trial_ev > 0) AS passed
    FROM (SELECT *, avg(ev) OVER (PARTITION BY symbol, experiment, trial) AS trial_ev FROM results) GROUP BY ALL)
SELECT v.*, v.mean_edge - baseline.mean_edge AS lift
FROM verdicts v LEFT JOIN verdicts baseline ON baseline.symbol = v.symbol AND baseline.experiment = 'price'"""
