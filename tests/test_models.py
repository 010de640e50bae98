"""Model jobs checked against brute-force fits and by held-out accuracy."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from velocast.operators.features import basic_design
from velocast.plans import forecasts, penalized
from velocast.plans.common import training_table


def basic_rows(spark, data_dir):
    rows = training_table(spark, data_dir, drop_leaking=True)
    terms = basic_design()
    design = rows.select(*[c.alias(n) for n, c in terms], F.col("count").cast("double").alias("y")).dropna()
    return [n for n, _ in terms], design


def test_least_squares_matches_numpy(spark, sf001):
    names, design = basic_rows(spark, sf001)
    pdf = design.toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf[names].to_numpy(float)])
    beta, *_ = np.linalg.lstsq(x, pdf["y"].to_numpy(float), rcond=None)
    report = {r["term"]: r["estimate"] for r in forecasts.coefficient_report(spark, sf001).collect()}
    got = np.array([report["(Intercept)"]] + [report[n] for n in names])
    np.testing.assert_allclose(got, beta, rtol=1e-6, atol=1e-6)


def test_poisson_matches_mllib_glm(spark, sf001):
    names, design = basic_rows(spark, sf001)
    data = VectorAssembler(inputCols=names, outputCol="features").transform(design)
    glm = GeneralizedLinearRegression(family="poisson", link="log", labelCol="y", maxIter=50, tol=1e-10).fit(data)
    report = {r["term"]: r["estimate"] for r in forecasts.poisson_coefficients(spark, sf001).collect()}
    np.testing.assert_allclose(report["(Intercept)"], glm.intercept, rtol=1e-5, atol=1e-6)
    np.testing.assert_allclose([report[n] for n in names], glm.coefficients.toArray(), rtol=1e-5, atol=1e-6)


def test_forecast_floors_at_zero_and_covers_every_reading(spark, sf001):
    out = forecasts.forecast_linear(spark, sf001)
    assert out.where(F.col("count") < 0).count() == 0
    assert out.count() == out.select("reading_id").distinct().count()
    test_ids = spark.read.parquet(f"{sf001}/demand_test.parquet").select("reading_id").distinct().count()
    assert out.count() == test_ids


def test_tiny_penalty_elastic_net_equals_least_squares(spark, sf001):
    grid = penalized.cv_elastic_net_grid(spark, sf001, v=5, levels=3).where(F.col("penalty") < 1e-9).toPandas()
    linear = {r["metric"]: r["mean"] for r in penalized.cv_linear_metrics(spark, sf001, v=5).collect()}
    for _, row in grid.iterrows():
        assert row["mean"] == pytest.approx(linear[row["metric"]], rel=1e-5)


def test_poisson_learns_the_same_from_equal_readings_as_one_row(spark):
    from velocast.operators.linear import poisson_irls
    from velocast.plans.forecasts import equal_readings

    rows = spark.range(5000).selectExpr("cast(id % 7 as double) as a", "cast(id % 3 as double) as b", "cast(1 + id % 7 + 5 * rand(3) as int) as count")
    terms = [("a", F.col("a")), ("b", F.col("b"))]
    grouped = equal_readings(rows, terms)
    assert grouped.count() == 21 and grouped.agg(F.sum("n")).first()[0] == 5000
    one, each = poisson_irls(grouped, terms, F.col("count"), weight=F.col("n")), poisson_irls(rows, terms, F.col("count").cast("double"))
    assert list(one.estimates().values()) == pytest.approx(list(each.estimates().values()), rel=1e-8)


@pytest.mark.parametrize("rows", [1000, 300_000])
def test_constant_and_dependent_columns_have_no_estimate(spark, rows):
    from velocast.operators.gram import cross_products
    from velocast.operators.linear import ols, standardize

    table = spark.range(rows).selectExpr("rand(1) * 30 as a", "20.3D as fixed", "rand(2) as noise")
    terms = [("a", F.col("a")), ("fixed", F.col("fixed")), ("twice", F.col("a") * 2 + 1)]
    label = F.col("a") * 3 + 5 + F.col("noise") - 0.5
    fit = ols(table, terms, label)[()]
    assert fit.coefficients[1:] == [None, None]
    assert fit.coefficients[0] == pytest.approx(3, abs=0.01) and fit.intercept == pytest.approx(5, abs=0.1)
    assert standardize(cross_products(table, terms, label)[()], 3).keep.tolist() == [True, False, True]
