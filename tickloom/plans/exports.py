"""Annotate chart exports with forecasts for re-import into the charting tool."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import metrics, text
from tickloom.models.forecaster import INPUT_SETS, QuantileForecaster
from tickloom.operators import forecasts
from tickloom.operators.cleaning import PRICES
from tickloom.operators.forecasts import HORIZONS
from tickloom.operators.labels import close_at_horizon, future_closes
from tickloom.operators.series import BY_BAR_NO, SeriesSpec, with_formulas
from tickloom.plans import inputs
from tickloom.runtime import (
    map_concurrently,
    materialize,
    resolve_output_dir,
    run_concurrently,
)
from tickloom.sources import landed
from tickloom.sources.logs import make_run_timestamp, write_reports
from tickloom.sources.tables import SCHEMAS

_LINE_KEYS = ["file_id", "line_no"]
_BY_LINE = SeriesSpec(["symbol", "file_id"], ["line_no"], "line_no")
_REQUIRED_COLUMNS = [landed.EXPORT_COLUMNS[name] for name in ("ts", *PRICES, "volume")]
_PREDICTION_COLUMNS = [f"pred_{horizon}" for horizon in HORIZONS]


def _with_model_inputs(closes: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add the forecaster's input features and future closes, dropping rows with insufficient history."""
    formulas = INPUT_SETS["closes"].formulas + future_closes(HORIZONS)
    return materialize(
        with_formulas(closes, formulas, series).filter(F.col("noise").isNotNull())
    )


def annotate_bar_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_lengths: Sequence[int] = (15, 60),
) -> DataFrame:
    """Annotate every chart export line with close price forecasts for viewing in the charting tool.

    One model per length is trained on the range bars, saved and reloaded. Each horizon uses the
    shortest model that covers it. A line is ``scored`` once its file has 60 preceding closes. The
    files are written to ``annotated_exports`` with the original text preserved and the forecasts appended.
    The ``skill`` report compares each horizon against a no-change baseline.
    """
    landed_files = spark.read.schema(SCHEMAS["landed_files"]).parquet(
        f"{data_dir}/landed_files.parquet"
    )
    output_dir = resolve_output_dir(spark, out_dir, "annotate_bar_exports")
    exports = landed.validate_export_headers(landed_files, _REQUIRED_COLUMNS)
    lines = landed.parse_export_lines(
        exports, {"close": landed.EXPORT_NUMERIC_COLUMNS["close"]}
    )
    lines = lines.withColumn("close", text.number(F.col("cell.close")))
    train_inputs, scoring_inputs = run_concurrently(
        spark,
        lambda: _with_model_inputs(
            inputs.range_bars(spark, data_dir).select("symbol", "bar_no", "close"),
            BY_BAR_NO,
        ),
        lambda: _with_model_inputs(
            lines.select("symbol", *_LINE_KEYS, "close").dropna(), _BY_LINE
        ),
    )

    def train_and_predict(length: int) -> DataFrame:
        model_dir = f"{output_dir}/forecaster_{length}"
        QuantileForecaster.train(
            train_inputs, "closes", [h for h in HORIZONS if h <= length]
        ).save(spark, model_dir)
        passthrough_cols = [
            *_LINE_KEYS,
            "close",
            f"{close_at_horizon(HORIZONS)} AS actual",
        ]
        predictions = QuantileForecaster.load(spark, model_dir).predict(
            scoring_inputs, passthrough_cols
        )
        return predictions.select(*_LINE_KEYS, "horizon", "close", "actual", "q50")

    predictions_by_length = dict(
        zip(model_lengths, map_concurrently(spark, train_and_predict, model_lengths))
    )
    merged = materialize(
        forecasts.select_shortest_model(predictions_by_length, _LINE_KEYS)
    )
    pivoted = forecasts.to_wide(
        merged, _LINE_KEYS, HORIZONS, {"pred_{}": "q50"}
    ).withColumn("scored", F.lit(True))
    annotated = lines.join(pivoted, _LINE_KEYS, "left").fillna(False, ["scored"])
    skill = (
        merged.dropna()
        .groupBy("horizon")
        .agg(
            F.count("*").alias("n"),
            *metrics.skill_metrics(F.col("q50"), F.col("actual"), F.col("close")),
        )
    )
    export_path = f"{output_dir}/annotated_exports/run={make_run_timestamp()}"
    run_concurrently(
        spark,
        lambda: landed.write_annotated(
            exports, annotated, _PREDICTION_COLUMNS, export_path
        ),
        lambda: write_reports(output_dir, skill=skill),
    )
    return annotated.select(
        *_LINE_KEYS, "line_text", "close", "scored", *_PREDICTION_COLUMNS
    )
