"""Forecast jobs: fit on the current, valid labelled readings, score every
distinct reading to forecast and write ``reading_id,station_id,datetime,count``
as headed comma-separated text.

Scoring is a narrow projection of the fitted model's column expression over
the scoring table: no join and no Python in the plan, just the one shuffle
that drops repeated deliveries of a reading.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.columns import clamp_nonnegative, timestamp_text
from velocast.operators.features import basic_columns, basic_design
from velocast.operators.linear import LinearFit, ols, poisson_irls
from velocast.plans.common import run_folder, scoring_table, training_table
from velocast.sources.delimited import read_predictions, write_delimited


@dataclass
class Forecast:
    """A written forecast: the rows read back from the folder, and the fit."""

    predictions: DataFrame
    path: str
    fit: object | None = None
    extras: dict | None = None


def predictor_guard() -> list[Column]:
    """The nine basic predictors; any NULL among them gives a NULL forecast."""
    return list(basic_columns().values())


def prediction_rows(scoring: DataFrame, value: Column) -> DataFrame:
    return scoring.select(
        "reading_id",
        "station_id",
        timestamp_text("datetime").alias("datetime"),
        value.cast("double").alias("count"),
    )


def write_forecast(spark: SparkSession, rows: DataFrame, folder: str, name: str) -> tuple[DataFrame, str]:
    path = os.path.join(folder, name)
    write_delimited(rows, path)
    return read_predictions(spark, path), path


def linear_fit(spark: SparkSession, data_dir: str) -> LinearFit:
    """Least squares of raw count on the dummy-coded basic predictors."""
    train = training_table(spark, data_dir, drop_leaking=True)
    return ols(train, basic_design(), F.col("count").cast("double"))[()]


def run_linear(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> Forecast:
    fit = linear_fit(spark, data_dir)
    terms = basic_design()
    value = clamp_nonnegative(fit.predictor([c for _, c in terms], guard=predictor_guard()))
    rows = prediction_rows(scoring_table(spark, data_dir), value)
    folder = run_folder(spark, "forecast_linear", out_dir)
    preds, path = write_forecast(spark, rows, folder, "predictions")
    return Forecast(preds, path, fit)


def forecast_linear(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Least squares forecast on the basic recipe, floored at zero."""
    return run_linear(spark, data_dir, out_dir).predictions


def coefficient_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of the least squares fit with standard errors, t statistics and p-values."""
    fit = linear_fit(spark, data_dir)
    return spark.createDataFrame(
        fit.table(), "term string, estimate double, std_error double, statistic double, p_value double"
    )


def equal_readings(train: DataFrame, terms: list[tuple[str, Column]]) -> DataFrame:
    """Readings with equal predictors as one row: their number ``n`` and mean ``count``.

    Poisson regression learns the same from these rows, and their number is
    bounded by the weather and calendar seen, not by the stations that report.
    """
    rows = train.select(*[c.alias(name) for name, c in terms], "count")
    return rows.groupBy(*[name for name, _ in terms]).agg(F.count("count").cast("double").alias("n"), F.avg("count").alias("count"))


def poisson_fit(train: DataFrame) -> LinearFit:
    """Poisson regression of the training rows' ``count`` on the basic predictors."""
    terms = basic_design()
    rows = equal_readings(train, terms)
    rows = rows.repartition(train.sparkSession.sparkContext.defaultParallelism).cache()  # a small table, but the passes over it compute a lot
    try:
        return poisson_irls(rows, [(name, F.col(name)) for name, _ in terms], F.col("count"), weight=F.col("n"))
    finally:
        rows.unpersist()


def forecast_poisson(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Poisson log-link regression on the basic recipe; the forecast is the mean count."""
    fit = poisson_fit(training_table(spark, data_dir, drop_leaking=True))
    terms = basic_design()
    value = clamp_nonnegative(F.exp(fit.predictor([c for _, c in terms], guard=predictor_guard())))
    rows = prediction_rows(scoring_table(spark, data_dir), value)
    folder = run_folder(spark, "forecast_poisson", out_dir)
    preds, _ = write_forecast(spark, rows, folder, "predictions")
    return preds


def poisson_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the Poisson fit on the log scale; aliased terms are NULL."""
    fit = poisson_fit(training_table(spark, data_dir, drop_leaking=True))
    rows = [(t, None if b is None else float(b)) for t, b in fit.estimates().items()]
    return spark.createDataFrame(rows, "term string, estimate double")


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training residuals of the least squares fit (no floor) by hour and working-day label."""
    fit = linear_fit(spark, data_dir)
    terms = basic_design()
    fitted = fit.predictor([c for _, c in terms], guard=predictor_guard())
    basic = basic_columns()
    rows = training_table(spark, data_dir, drop_leaking=True).select(
        basic["hour"].alias("hour"), basic["workingday"].alias("workingday"), (F.col("count") - fitted).alias("residual")
    )
    return rows.groupBy("hour", "workingday").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("residual").alias("mean_residual"),
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"),
    )


def forecast_system_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares forecast summed per system and day, with scored and unscored readings."""
    fit = linear_fit(spark, data_dir)
    terms = basic_design()
    value = clamp_nonnegative(fit.predictor([c for _, c in terms], guard=predictor_guard()))
    rows = scoring_table(spark, data_dir).select("system_id", F.to_date("datetime").alias("day"), value.alias("count"))
    return rows.groupBy("system_id", "day").agg(
        F.coalesce(F.sum("count"), F.lit(0.0)).alias("forecast"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("count").isNull()).alias("unscored"),
    )


# ---------------------------------------------------------------------------
# One least squares model per system


def per_system_fits(spark: SparkSession, data_dir: str) -> dict[tuple, tuple[LinearFit, dict]]:
    """Least squares per system from one grouped aggregate, with the labels each system saw."""
    from velocast.operators.features import dummy_terms
    from velocast.operators.gram import cross_products
    from velocast.operators.linear import ols_from_gram
    from velocast.functions.columns import FACTOR_LEVELS

    train = training_table(spark, data_dir, drop_leaking=True)
    terms = basic_design()
    grams = cross_products(train, terms, F.col("count").cast("double"), by=["system_id"])
    names = [n for n, _ in terms]
    out = {}
    for key, g in grams.items():
        fit = ols_from_gram(g, names, with_inference=False)
        present: dict[str, list[str]] = {}
        sums = dict(zip(names, g.n * g.mean))
        for c, levels in FACTOR_LEVELS.items():
            counts = {lv: sums[f"{c}{lv}"] for lv in levels[1:]}
            counts[levels[0]] = g.n - sum(counts.values())
            present[c] = [lv for lv in levels if counts[lv] > 0.5]
        out[key] = (fit, present)
    return out


def per_system_linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every system's least squares terms; NULL where a term is not estimable in that system."""
    rows = []
    for (system_id,), (fit, _) in per_system_fits(spark, data_dir).items():
        for term, est in fit.estimates().items():
            rows.append((int(system_id), term, None if est is None else float(est)))
    return spark.createDataFrame(rows, "system_id bigint, term string, estimate double")


def per_system_forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every reading with its own system's least squares model, floored at zero.

    The models form a table with one row per system, joined to the scoring
    rows on ``system_id``.
    """
    fits = per_system_fits(spark, data_dir)
    terms = basic_design()
    names = [n for n, _ in terms]
    rows = []
    for (system_id,), (fit, present) in fits.items():
        coefs = [0.0 if b is None else float(b) for b in fit.coefficients]
        rows.append((int(system_id), float(fit.intercept), coefs, present["season"], present["holiday"], present["workingday"], present["weather"]))
    models = spark.createDataFrame(
        rows,
        "system_id bigint, intercept double, coefs array<double>, p_season array<string>, p_holiday array<string>, "
        "p_workingday array<string>, p_weather array<string>",
    )
    basic = basic_columns()
    scoring = scoring_table(spark, data_dir).join(models, "system_id", "left")
    value = F.col("intercept")
    for i, (_, c) in enumerate(terms):
        value = value + F.col("coefs")[i] * c
    ok = F.col("intercept").isNotNull()
    for c in predictor_guard():
        ok = ok & c.isNotNull()
    for c in ("season", "holiday", "workingday", "weather"):
        ok = ok & F.array_contains(F.col(f"p_{c}"), basic[c])
    return scoring.select(
        "reading_id", "system_id", timestamp_text("datetime").alias("datetime"),
        clamp_nonnegative(F.when(ok, value)).alias("count"),
    )
