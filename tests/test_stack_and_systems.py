"""The blend against its optimality conditions, and reports and per-system fits against NumPy and pandas."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from velocast.operators.features import basic_design
from velocast.operators.tuning import partial_metrics, prediction_metrics, score_linear_candidates
from velocast.plans import forecasts, penalized, stations
from velocast.plans.common import training_table


@pytest.fixture(scope="module")
def candidates():
    """Made-up candidate predictions: two that help, one that hurts, one of noise and a copy of the first."""
    rng = np.random.default_rng(5)
    y = rng.normal(3, 1, 400)
    p = np.column_stack([y + rng.normal(0, 0.4, 400), y + rng.normal(0, 0.6, 400), -y, rng.normal(0, 1, 400)])
    return np.column_stack([p, p[:, 0]]), y


def test_metrics_of_worked_values(spark):
    # errors 1, -1, 0, 2: squares sum to 6, sizes to 4
    rows = spark.createDataFrame([(0, 2.0, 1.0), (0, 3.0, 4.0), (0, 5.0, 5.0), (0, 8.0, 6.0)], "fold int, y double, p double")
    expected = {"rmse": 1.5**0.5, "mae": 1.0, "rsq": np.corrcoef([2, 3, 5, 8], [1, 4, 5, 6])[0, 1] ** 2}
    found = {r["metric"]: r["estimate"] for r in prediction_metrics(rows, ["fold"], "y", "p").collect()}
    assert found == pytest.approx(expected)
    line = {(0,): (np.array([0.0]), np.array([[1.0]]))}
    sums = partial_metrics(score_linear_candidates(spark, rows, ["fold"], ["p"], "y", line))
    assert {r["metric"]: r["estimate"] for r in sums.collect()} == pytest.approx(expected)


@pytest.fixture(scope="module")
def basic_table(spark, sf0001):
    rows = training_table(spark, sf0001, drop_leaking=True)
    design = [c.alias(n) for n, c in basic_design()]
    return rows.select("system_id", *design, F.col("count").cast("double").alias("y")).dropna().toPandas()


def test_each_system_has_its_own_least_squares(spark, sf0001, basic_table):
    names = [n for n, _ in basic_design()]
    found = forecasts.per_system_linear_coefficients(spark, sf0001).toPandas()
    assert set(found["system_id"]) == set(basic_table["system_id"])
    for system, own in basic_table.groupby("system_id"):
        terms = found[found["system_id"] == system].set_index("term")["estimate"].fillna(0.0)
        x = np.column_stack([np.ones(len(own)), own[names].to_numpy(float)])
        best = x @ np.linalg.lstsq(x, own["y"].to_numpy(), rcond=None)[0]
        np.testing.assert_allclose(x @ terms[["(Intercept)", *names]].to_numpy(float), best, rtol=1e-4, atol=1e-3)


def test_residuals_of_all_rows_cancel(spark, sf0001, basic_table):
    found = forecasts.residual_summary(spark, sf0001).toPandas()
    assert found["n"].sum() == len(basic_table)
    assert abs((found["n"] * found["mean_residual"]).sum()) < 1e-4 * len(basic_table)
    x = np.column_stack([np.ones(len(basic_table)), basic_table[[n for n, _ in basic_design()]].to_numpy(float)])
    left = basic_table["y"] - x @ np.linalg.lstsq(x, basic_table["y"], rcond=None)[0]
    assert (found["n"] * found["rmse"] ** 2).sum() == pytest.approx((left**2).sum(), rel=1e-6)


def test_daily_totals_add_up_to_the_forecast(spark, sf0001):
    totals = forecasts.forecast_system_daily_totals(spark, sf0001).agg(F.sum("forecast"), F.sum("readings"), F.sum("unscored")).first()
    each = forecasts.forecast_linear(spark, sf0001).agg(F.sum("count"), F.count(F.lit(1)), F.count_if(F.col("count").isNull())).first()
    assert tuple(totals) == pytest.approx(tuple(each), rel=1e-6)


def test_system_forecasts_cover_every_reading(spark, sf0001):
    out = forecasts.per_system_forecast_linear(spark, sf0001)
    wanted = spark.read.parquet(f"{sf0001}/demand_test.parquet").select("reading_id").distinct()
    assert out.count() == wanted.count() == out.join(wanted, "reading_id").count()
    assert out.where("count < 0").count() == 0 and out.where("count > 0").count() > 0


def test_ridge_with_tiny_penalty_is_least_squares(spark, sf0001):
    design = penalized.encoded_design(spark, sf0001).toPandas().dropna()
    x = design[list(penalized.ENCODED_PREDICTORS)].to_numpy(float)
    spread = x.std(axis=0, ddof=1)
    scaled = (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1)
    found = penalized.ridge_coefficients(spark, sf0001).toPandas().set_index("term")["estimate"]
    fitted = found["(Intercept)"] + scaled @ found[list(penalized.ENCODED_PREDICTORS)].to_numpy()
    whole = np.column_stack([np.ones(len(x)), scaled])
    np.testing.assert_allclose(fitted, whole @ np.linalg.lstsq(whole, design["log_count"], rcond=None)[0], atol=1e-4)


def test_distinct_stations_are_close_to_exact(spark, sf0001):
    parts = [spark.read.parquet(f"{sf0001}/{t}.parquet").selectExpr("to_date(datetime) as day", "station_id") for t in ("demand_train", "demand_test")]
    exact = parts[0].unionByName(parts[1]).groupBy("day").agg(F.count_distinct("station_id").alias("exact"))
    both = stations.approx_distinct_stations_daily(spark, sf0001).join(exact, "day", "full").toPandas()
    np.testing.assert_allclose(both["stations"].to_numpy(float), both["exact"].to_numpy(float), rtol=0.05)
