"""Penalised linear jobs on the encoded recipe and the log outcome.

All of them start from one aggregate: the cross-product sums of the twelve
unstandardised encoded predictors and ``ln(count)``, grouped by fold (and by
system where the job is per system).  A fold's training statistics are the
total minus the fold, so the recipe is "refitted" on every fold's training
part without another pass, and one set of sums serves every configuration
of the grid.  Held-out metrics take a second pass that scores all
configurations at once.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.functions.columns import clamp_nonnegative
from velocast.operators.features import ENCODED_PREDICTORS, basic_columns, design_columns
from velocast.operators.gram import Gram, cross_products, total
from velocast.operators.linear import (
    INTERCEPT,
    LinearFit,
    elastic_net_grid,
    elastic_net_path as solve_path,
    elastic_net_paths,
    ols_from_gram,
    raw_scale,
    standardize,
)
from velocast.operators.tuning import (
    partial_metrics,
    score_linear_candidates,
    select_best,
    summarize_folds,
    with_folds,
)
from velocast.plans.common import materialize, run_folder, scoring_table, training_table
from velocast.plans.forecasts import predictor_guard, prediction_rows, write_forecast

P = len(ENCODED_PREDICTORS)
ENET_LEVELS = 10
STACK_ENET_LEVELS = 5


def grid_frame(spark: SparkSession, grid: list[tuple[float, float]]) -> DataFrame:
    return spark.createDataFrame(
        [(i, float(p), float(m)) for i, (p, m) in enumerate(grid)], "config int, penalty double, mixture double"
    )


def encoded_design(spark: SparkSession, data_dir: str, v: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """Training rows as the twelve raw encoded predictors plus ``log_count`` (and ``fold``)."""
    keep = keep or ["reading_id", "system_id"]
    rows = training_table(spark, data_dir, drop_leaking=True)
    design = design_columns(rows, keep=keep + ["count"]).withColumn("log_count", F.log(F.col("count").cast("double"))).drop("count")
    return with_folds(design, v) if v else design


def design_terms() -> list[tuple[str, F.Column]]:
    return [(c, F.col(c)) for c in ENCODED_PREDICTORS]


def grams_by(design: DataFrame, by: list[str]) -> dict[tuple, Gram]:
    return cross_products(design, design_terms(), F.col("log_count"), by=by)


def training_grams(fold_grams: dict[tuple, Gram]) -> dict[tuple, Gram]:
    """Training-part sums of every fold: the total minus the fold."""
    tot = total(fold_grams)
    return {k: tot - g for k, g in fold_grams.items()}


def enet_coefficients(train_gram: Gram, grid: list[tuple[float, float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Raw-scale intercepts and slopes, and standardised slopes, for every configuration."""
    prob = standardize(train_gram, P)
    pen = np.array([g[0] for g in grid])
    mix = np.array([g[1] for g in grid])
    b = solve_path(prob, pen, mix)
    a0, beta = raw_scale(prob, b)
    return a0, beta, b


def elastic_net_fold_metrics(
    spark: SparkSession, design: DataFrame, grid: list[tuple[float, float]], by: list[str] | None = None, min_rows: int = 0
) -> DataFrame:
    """Per fold (and group) metrics of every configuration: ``by..., fold, config, metric, estimate``."""
    by = by or []
    grams = grams_by(design, by + ["fold"])
    coefs: dict[tuple, tuple] = {}
    groups: dict[tuple, dict] = {}
    for key, g in grams.items():
        groups.setdefault(key[:-1], {})[key] = g
    pen = np.array([g[0] for g in grid])
    mix = np.array([g[1] for g in grid])
    for gkey, fold_grams in groups.items():
        if sum(g.rows for g in fold_grams.values()) < max(min_rows, 2):
            continue
        trains = [(key, tg) for key, tg in training_grams(fold_grams).items() if tg.rows >= 2]
        if not trains:
            continue
        probs = [standardize(tg, P) for _, tg in trains]
        paths = elastic_net_paths(probs, pen, mix)
        for (key, _), prob, b in zip(trains, probs, paths):
            coefs[key] = raw_scale(prob, b)
    sums = score_linear_candidates(spark, design, by + ["fold"], list(ENCODED_PREDICTORS), "log_count", coefs)
    metrics = partial_metrics(sums)
    parts = F.split("key", r"\|")
    cols = [parts.getItem(i).cast("bigint").alias(b) for i, b in enumerate(by)]
    return metrics.select(*cols, parts.getItem(len(by)).cast("int").alias("fold"), "config", "metric", "estimate")


def _with_grid(spark: SparkSession, df: DataFrame, grid: list[tuple[float, float]]) -> DataFrame:
    return df.join(F.broadcast(grid_frame(spark, grid)), "config")


def cv_elastic_net_grid(spark: SparkSession, data_dir: str, v: int = 20, levels: int = ENET_LEVELS) -> DataFrame:
    """Fold-averaged RMSE, MAE and R-squared of every elastic-net configuration."""
    grid = elastic_net_grid(levels)
    folder = run_folder(spark, "cv_elastic_net_grid", None)
    design = materialize(spark, encoded_design(spark, data_dir, v), folder, "design", cache=False)
    fm = materialize(spark, elastic_net_fold_metrics(spark, design, grid), folder, "fold_metrics", cache=False)
    return _with_grid(spark, summarize_folds(fm, ["config"]), grid).select("penalty", "mixture", "metric", "mean", "n", "std_err")


def tuning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated RMSE by penalty, one series per mixture."""
    cv = cv_elastic_net_grid(spark, data_dir)
    return cv.where(F.col("metric") == "rmse").select("mixture", "penalty", "mean").orderBy("mixture", "penalty")


def best_config(cv: DataFrame) -> DataFrame:
    return select_best(cv, ["mixture", "penalty"]).select("penalty", "mixture", "mean")


def select_best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """The elastic-net configuration with the lowest mean cross-validated RMSE."""
    return best_config(cv_elastic_net_grid(spark, data_dir))


def fit_encoded(spark: SparkSession, data_dir: str, penalty: float, mixture: float) -> tuple[LinearFit, np.ndarray, Gram]:
    """Elastic net on all training rows; returns the raw-scale fit and standardised slopes."""
    g = grams_by(encoded_design(spark, data_dir), [])[()]
    a0, beta, b = enet_coefficients(g, [(penalty, mixture)])
    fit = LinearFit(list(ENCODED_PREDICTORS), float(a0[0]), [float(x) for x in beta[0]])
    return fit, b[0], g


def encoded_forecast_rows(spark: SparkSession, data_dir: str, fit: LinearFit, floor: bool = True) -> DataFrame:
    scoring = scoring_table(spark, data_dir)
    design = design_columns(scoring, keep=["reading_id", "station_id", "datetime"])
    pred = fit.predictor([F.col(c) for c in ENCODED_PREDICTORS], guard=[F.col(c) for c in ENCODED_PREDICTORS])
    value = F.exp(pred)
    value = clamp_nonnegative(value) if floor else value
    return prediction_rows(design, value)


def ridge_coefficients(spark: SparkSession, data_dir: str, penalty: float = 1e-10) -> DataFrame:
    """Ridge (pure L2) coefficients on the standardised scale, intercept first."""
    fit, b, g = fit_encoded(spark, data_dir, penalty, 0.0)
    return _standardized_rows(spark, g, b)


def _standardized_rows(spark: SparkSession, g: Gram, b: np.ndarray) -> DataFrame:
    ybar = float(g.mean[P])
    rows = [(INTERCEPT, ybar)] + [(c, float(x)) for c, x in zip(ENCODED_PREDICTORS, b)]
    return spark.createDataFrame(rows, "term string, estimate double")


def forecast_ridge(spark: SparkSession, data_dir: str, out_dir: str | None = None, penalty: float = 1e-10) -> DataFrame:
    """Ridge regression of log rentals on the encoded recipe, back-transformed with exp."""
    fit, _, _ = fit_encoded(spark, data_dir, penalty, 0.0)
    rows = encoded_forecast_rows(spark, data_dir, fit)
    preds, _ = write_forecast(spark, rows, run_folder(spark, "forecast_ridge", out_dir), "predictions")
    return preds


def forecast_elastic_net(spark: SparkSession, data_dir: str, out_dir: str | None = None, v: int = 20) -> DataFrame:
    """Tune the elastic net by 20-fold CV, refit the best on all rows and forecast."""
    folder = run_folder(spark, "forecast_elastic_net", out_dir)
    grid = elastic_net_grid(ENET_LEVELS)
    design = materialize(spark, encoded_design(spark, data_dir, v), folder, "design", cache=False)
    fm = materialize(spark, elastic_net_fold_metrics(spark, design, grid), folder, "fold_metrics", cache=False)
    cv = _with_grid(spark, summarize_folds(fm, ["config"]), grid).select("penalty", "mixture", "metric", "mean", "n", "std_err")
    cv.write.mode("overwrite").parquet(os.path.join(folder, "cv_metrics"))
    best = best_config(cv).first()
    spark.createDataFrame([(float(best["penalty"]), float(best["mixture"]), float(best["mean"]))], "penalty double, mixture double, mean double").write.mode("overwrite").json(os.path.join(folder, "chosen"))
    g = grams_by(design, [])[()]
    a0, beta, _ = enet_coefficients(g, [(best["penalty"], best["mixture"])])
    fit = LinearFit(list(ENCODED_PREDICTORS), float(a0[0]), [float(x) for x in beta[0]])
    preds, _ = write_forecast(spark, encoded_forecast_rows(spark, data_dir, fit), folder, "predictions")
    return preds


def elastic_net_path(spark: SparkSession, data_dir: str, levels: int = ENET_LEVELS) -> DataFrame:
    """Standardised coefficients of every grid configuration fitted on all training rows."""
    grid = elastic_net_grid(levels)
    g = grams_by(encoded_design(spark, data_dir), [])[()]
    _, _, b = enet_coefficients(g, grid)
    ybar = float(g.mean[P])
    rows = []
    for (pen, mix), brow in zip(grid, b):
        rows.append((float(pen), float(mix), INTERCEPT, ybar))
        rows.extend((float(pen), float(mix), c, float(x)) for c, x in zip(ENCODED_PREDICTORS, brow))
    return spark.createDataFrame(rows, "penalty double, mixture double, term string, estimate double")


def cv_linear_metrics(spark: SparkSession, data_dir: str, v: int = 5) -> DataFrame:
    """Five-fold RMSE, MAE and R-squared of least squares on the encoded recipe."""
    folder = run_folder(spark, "cv_linear_metrics", None)
    design = materialize(spark, encoded_design(spark, data_dir, v), folder, "design", cache=False)
    grams = grams_by(design, ["fold"])
    coefs = {}
    for key, tg in training_grams(grams).items():
        fit = ols_from_gram(tg, list(ENCODED_PREDICTORS), with_inference=False)
        coefs[key] = (np.array([fit.intercept]), np.array([[0.0 if b is None else b for b in fit.coefficients]]))
    metrics = partial_metrics(score_linear_candidates(spark, design, ["fold"], list(ENCODED_PREDICTORS), "log_count", coefs))
    return summarize_folds(metrics, []).select("metric", "mean", "n", "std_err")


def per_system_best_elastic_net(spark: SparkSession, data_dir: str, v: int = 5, min_rows: int = 5) -> DataFrame:
    """Per system, the stacking-grid elastic net with the lowest 5-fold RMSE."""
    grid = elastic_net_grid(STACK_ENET_LEVELS)
    folder = run_folder(spark, "per_system_best_elastic_net", None)
    design = materialize(spark, encoded_design(spark, data_dir, v), folder, "design", cache=False)
    counts = design.groupBy("system_id").count().where(F.col("count") >= min_rows).select("system_id")
    eligible = design.join(F.broadcast(counts), "system_id")
    fm = elastic_net_fold_metrics(spark, eligible, grid, by=["system_id"])
    summary = summarize_folds(fm, ["system_id", "config"]).where(F.col("metric") == "rmse")
    summary = _with_grid(spark, summary, grid)
    w = Window.partitionBy("system_id").orderBy(F.asc_nulls_last("mean"), "mixture", "penalty")
    best = summary.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    out = best.select("system_id", "penalty", "mixture", F.col("mean").alias("mean_rmse"))
    return materialize(spark, out, folder, "best", cache=False)
