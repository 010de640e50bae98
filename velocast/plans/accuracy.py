"""How far the forecasts can be trusted: ranges around them, and the cost of keeping old models."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.columns import clamp_nonnegative, fold_of, timestamp_text
from velocast.operators.features import basic_design
from velocast.operators.gram import Gram, cross_products, total
from velocast.operators.linear import LinearFit, ols_from_gram, penalized_fit, poisson_irls
from velocast.operators.quantiles import group_quantiles
from velocast.plans.common import materialize, run_folder, scoring_table, training_table
from velocast.plans.forecasts import predictor_guard

KEPT_BEFORE = dt.date(2024, 1, 1)


def forecast_intervals(spark: SparkSession, data_dir: str, v: int = 5) -> DataFrame:
    """The least squares forecast with a range that should hold four in five actual counts.

    The range comes from the errors that models of the other folds make on held-out
    training rows, taken separately by hour and working day.
    """
    terms = basic_design()
    names, columns = [n for n, _ in terms], [c for _, c in terms]
    folder = run_folder(spark, "forecast_intervals", None)
    design = [c.alias(n) for n, c in zip(names, columns)]
    train = training_table(spark, data_dir, drop_leaking=True)
    train = train.select(fold_of("reading_id", v).alias("fold"), F.hour("datetime").alias("_hour"), "workingday", "count", *design)
    train = materialize(spark, train, folder, "design", cache=False)
    plain = [F.col(n) for n in names]
    sums = cross_products(train, list(zip(names, plain)), F.col("count").cast("double"), by=["fold"])
    none = F.lit(None).cast("double")
    if not sums:
        return scoring_table(spark, data_dir).select(
            "reading_id", "station_id", timestamp_text("datetime").alias("datetime"), none.alias("count"), none.alias("lower"), none.alias("upper")
        )
    whole = total(sums)
    held_out = none
    for (fold,), own in sums.items():
        if whole.rows > own.rows:
            fit = ols_from_gram(whole - own, names, with_inference=False)
            held_out = F.when(F.col("fold") == fold, fit.predictor(plain)).otherwise(held_out)
    errors = train.select("_hour", "workingday", (F.col("count") - held_out).alias("error"))
    spread = materialize(spark, group_quantiles(errors, ["_hour", "workingday"], "error", {"low": 0.1, "high": 0.9}), folder, "errors", cache=False)

    value = ols_from_gram(whole, names, with_inference=False).predictor(columns, guard=predictor_guard())
    rows = scoring_table(spark, data_dir).select(
        "reading_id", "station_id", timestamp_text("datetime").alias("datetime"), F.hour("datetime").alias("_hour"), "workingday", value.alias("_value")
    )
    rows = rows.join(F.broadcast(spread), ["_hour", "workingday"], "left")  # 48 rows at most
    return rows.select(
        "reading_id", "station_id", "datetime", clamp_nonnegative("_value").alias("count"),
        clamp_nonnegative(F.col("_value") + F.col("low")).alias("lower"), clamp_nonnegative(F.col("_value") + F.col("high")).alias("upper"),
    )


def refit_or_keep_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Error of each month's forecasts by models kept since 2024 began and by models refitted each month.

    Readings with equal predictors count as one weighted row.  Least squares and
    ridge models of every month come from running totals of monthly sums.  All
    models are written to ``models`` in the job's folder, and the months are
    scored from there.
    """
    terms = basic_design()
    names = [n for n, _ in terms]
    plain = [(n, F.col(n)) for n in names]
    folder = run_folder(spark, "refit_or_keep_by_month", out_dir)
    count = F.col("count").cast("double")
    rows = training_table(spark, data_dir, drop_leaking=True).select(
        F.trunc(F.to_date("datetime"), "month").alias("month"), *[c.alias(n) for n, c in terms], count.alias("count")
    )
    sums = [F.count(F.lit(1)).cast("double").alias("n"), F.avg("count").alias("mean"), F.avg(F.ln("count")).alias("log_mean"), F.sum(F.col("count") ** 2).alias("squares")]
    vectors = materialize(spark, rows.groupBy("month", *names).agg(*sums), folder, "vectors")

    plain_sums = cross_products(vectors, plain, F.col("mean"), weight=F.col("n"), by=["month"])
    log_sums = cross_products(vectors, plain, F.col("log_mean"), weight=F.col("n"), by=["month"])

    def fits(before: dt.date) -> dict[str, LinearFit]:
        def earlier(sums: dict[tuple, Gram]) -> dict[tuple, Gram]:
            return {k: g for k, g in sums.items() if k[0] < before}

        if not earlier(plain_sums):
            return {}
        return {
            "linear": ols_from_gram(total(earlier(plain_sums)), names, with_inference=False),
            "poisson": poisson_irls(vectors.where(F.col("month") < F.lit(before)), plain, F.col("mean"), weight=F.col("n")),
            "ridge": penalized_fit(total(earlier(log_sums)), names, 1e-10, 0.0),
        }

    kept = fits(KEPT_BEFORE)
    models = []
    for month in sorted(k[0] for k in plain_sums if k[0] >= KEPT_BEFORE):
        new = kept if month == KEPT_BEFORE else fits(month)
        for model in ("linear", "poisson", "ridge"):
            both = [None if f is None else [f.intercept, *(b or 0.0 for b in f.coefficients)] for f in (kept.get(model), new.get(model))]
            models.append((month, model, *both))
    path = os.path.join(folder, "models")
    spark.createDataFrame(models, "month date, model string, kept array<double>, refit array<double>").write.mode("overwrite").parquet(path)

    def error(model: str) -> F.Column:
        value = F.col(model)[0]
        for i, n in enumerate(names):
            value = value + F.col(model)[i + 1] * F.col(n)
        value = F.when(F.col("model") == "linear", clamp_nonnegative(value)).otherwise(F.exp(value))
        squares = F.col("squares") - 2 * value * F.col("n") * F.col("mean") + F.col("n") * value * value
        return F.sqrt(F.sum(squares) / F.sum("n"))

    scored = vectors.join(F.broadcast(spark.read.parquet(path)), "month")  # three rows a month
    return scored.groupBy("month", "model").agg(
        F.sum("n").cast("bigint").alias("n"), error("kept").alias("kept_rmse"), error("refit").alias("refit_rmse")
    )
