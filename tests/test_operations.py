"""Anomalies and filled gaps against SQL; ranges, shortages, sites and refits against NumPy and pandas."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_result
from velocast.functions.columns import fold_of
from velocast.operators.features import basic_design
from velocast.operators.quantiles import group_quantiles
from velocast.operators.validation import classify_training
from velocast.plans import accuracy, common, operations
from velocast.plans.common import scoring_table, training_table

SQL = {
    "anomalies": (operations.station_demand_anomalies, operations.STATION_DEMAND_ANOMALIES_SQL),
    "gaps": (operations.fill_context_gaps, operations.FILL_CONTEXT_GAPS_SQL),
}


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    job, sql = SQL[name]
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duckdb_result(path, sql))


def test_group_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.integers(0, 4, 999), "x": rng.normal(0, 30, 999).round(1)})
    pdf.loc[pdf.g == 3, "x"] = 7.5  # ties only
    pdf = pd.concat([pdf, pd.DataFrame({"g": [9], "x": [-2.25]})])
    found = group_quantiles(spark.createDataFrame(pdf).repartition(5), ["g"], "x", {"a": 0.1, "b": 0.9, "top": 1.0}).toPandas().set_index("g")
    for g, own in pdf.groupby("g"):
        np.testing.assert_allclose(found.loc[g, ["a", "b", "top"]].astype(float), np.quantile(own.x, [0.1, 0.9, 1.0]))


def design_of(spark, folder) -> pd.DataFrame:
    keys = ["datetime", "workingday", "count", fold_of("reading_id", 5).alias("fold")]
    return training_table(spark, folder).select(*keys, *[c.alias(n) for n, c in basic_design()]).toPandas()


def least_squares(rows: pd.DataFrame, y) -> np.ndarray:
    x = np.column_stack([np.ones(len(rows)), rows[[n for n, _ in basic_design()]]])
    return np.linalg.lstsq(x, y, rcond=None)[0]


def fitted(rows: pd.DataFrame, beta: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows[[n for n, _ in basic_design()]]]) @ beta


def test_intervals_add_quantiles_of_held_out_errors(spark, sf0001):
    train = design_of(spark, sf0001)
    train["error"] = 0.0
    for fold in range(5):
        held = train.fold == fold
        train.loc[held, "error"] = train["count"][held] - fitted(train[held], least_squares(train[~held], train["count"][~held]))
    train["hour"] = train.datetime.dt.hour
    wanted = train.groupby(["hour", "workingday"]).error.quantile([0.1, 0.9]).unstack()
    found = accuracy.forecast_intervals(spark, sf0001)
    columns = [c.alias(n) for n, c in basic_design()]
    found = found.join(scoring_table(spark, sf0001).select("reading_id", "workingday", *columns), "reading_id").toPandas()
    assert len(found) == scoring_table(spark, sf0001).count()
    found["hour_key"] = pd.to_datetime(found.datetime).dt.hour
    known = found.dropna(subset=["count"]).join(wanted, on=["hour_key", "workingday"])
    value = fitted(known, least_squares(train, train["count"]))
    np.testing.assert_allclose(known["count"], np.maximum(value, 0), atol=1e-6)
    np.testing.assert_allclose(known.lower.astype(float), np.where(known[0.1].isna(), np.nan, np.maximum(value + known[0.1], 0)), atol=1e-6)
    np.testing.assert_allclose(known.upper.astype(float), np.where(known[0.9].isna(), np.nan, np.maximum(value + known[0.9], 0)), atol=1e-6)
    assert found[found["count"].isna()][["lower", "upper"]].isna().all(axis=None)


def test_kept_and_refitted_models(spark, sf0001):
    train = design_of(spark, sf0001)
    train["month"] = train.datetime.dt.to_period("M").dt.to_timestamp()
    found = accuracy.refit_or_keep_by_month(spark, sf0001).toPandas()
    found["month"] = pd.to_datetime(found.month)
    assert len(found) == 3 * train[train.month >= "2024-01-01"].month.nunique()
    first = found[found.month == "2024-01-01"]
    np.testing.assert_allclose(first.kept_rmse, first.refit_rmse)
    for model, outcome, back in [("linear", lambda y: y, lambda v: np.maximum(v, 0)), ("ridge", np.log, np.exp)]:
        for month in ("2024-02-01", "2024-12-01"):
            own = train[train.month == month]
            row = found[(found.month == month) & (found.model == model)].iloc[0]
            assert row.n == len(own)
            for column, before in (("kept_rmse", "2024-01-01"), ("refit_rmse", month)):
                old = train[train.month < before]
                error = own["count"] - back(fitted(own, least_squares(old, outcome(old["count"]))))
                assert row[column] == pytest.approx(np.sqrt((error**2).mean()), rel=1e-5)


def test_latest_report_before_each_reading(spark):
    def at(minute):
        return datetime(2024, 3, 1) + timedelta(minutes=minute)

    readings = spark.createDataFrame(
        [(1, 7, at(60), 5.0), (2, 7, at(0), 5.0), (3, 8, at(60), None), (4, 7, at(90), 1.0)],
        "reading_id long, station_id long, datetime timestamp_ntz, demand double",
    )
    reports = spark.createDataFrame(
        [(1, 7, at(60), 3), (2, 7, at(60), 4), (3, 7, at(61), 9), (3, 7, at(61), 9), (4, 9, at(1), 2)],
        "status_id long, station_id long, reported_at timestamp_ntz, bikes_available int",
    )
    found = {r.reading_id: (r.bikes, r.reported_at) for r in operations.latest_reports(readings, reports).collect()}
    assert found == {1: (4, at(60)), 2: (None, None), 3: (None, None), 4: (9, at(61))}


def test_shortage_is_demand_beyond_the_bikes(spark, odd):
    found = operations.forecast_bike_shortage(spark, odd)
    assert found.count() == scoring_table(spark, odd).count()
    rows = found.toPandas()
    wanted = (rows.demand - rows.bikes).clip(lower=0)
    np.testing.assert_allclose(rows.shortage.astype(float), wanted.astype(float))
    assert (rows.reported_at.dropna() <= rows.datetime[rows.reported_at.notna()]).all()


def test_shortage_classifies_the_readings_once(spark, sf0001, monkeypatch):
    calls, classify = [], common.classified_training
    monkeypatch.setattr(common, "classified_training", lambda *args: calls.append(args) or classify(*args))
    operations.forecast_bike_shortage(spark, sf0001)
    assert len(calls) == 1


def test_a_repeated_delivery_does_not_supersede_itself(spark):
    hour = datetime(2024, 3, 1, 8)
    rows = [(i, 7, hour, n, hour + timedelta(hours=late)) for i, n, late in [(1, 5, 1), (2, 6, 2), (3, 9, 3), (3, 9, 8), (2, 6, 2), (None, 4, 1)]]
    train = spark.createDataFrame(rows, "reading_id long, station_id long, datetime timestamp_ntz, count int, loaded_at timestamp_ntz").coalesce(1)
    context = {"season": 1, "holiday": 0, "workingday": 1, "weather": 1, "temp": 9.0, "atemp": 9.0, "humidity": 50, "windspeed": 3.0}
    found = classify_training(train.withColumns({c: F.lit(v) for c, v in context.items()})).collect()
    assert sorted((r.reading_id or 0, r.status) for r in found) == [(0, "superseded"), (1, "superseded"), (2, "superseded"), (3, "ok")]


def test_sites_match_least_squares_over_stations(spark, sf001):
    found = operations.station_site_benchmark(spark, sf001).toPandas()
    sites = spark.read.parquet(f"{sf001}/stations.parquet").toPandas()
    rows = found.merge(sites.drop(columns="system_id"), on="station_id")
    rows["opened"] = (pd.to_datetime(rows.opened_on) - pd.Timestamp("2023-01-01")).dt.days
    numbers = ["capacity", "latitude", "longitude", "opened"]
    used = rows.dropna(subset=["mean_count", *numbers])
    x = np.column_stack([(used[numbers] - used[numbers].mean()) / used[numbers].std(), pd.get_dummies(used.system_id).astype(float)])
    beta = np.linalg.lstsq(x, np.log(used.mean_count.astype(float)), rcond=None)[0]
    np.testing.assert_allclose(used.expected.astype(float), np.exp(x @ beta), rtol=1e-5)
    assert len(found) == len(sites)
    assert rows[rows[numbers].isna().any(axis=1)].expected.isna().all()
    assert np.log(used.ratio.astype(float)).groupby(used.system_id).sum().abs().max() < 1e-5
