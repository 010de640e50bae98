"""Cross-validation and tuning of any workflow, on a made-up table that has nothing to do with bikes."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from velocast.operators.linear import ols, poisson_irls
from velocast.operators.tuning import Range, spaced_grid

FOLD = "cast(visit % 4 as int)"


@pytest.fixture(scope="module")
def clinics():
    """Made-up waiting times of patients."""
    rng = np.random.default_rng(8)
    n = 600
    age, ward = rng.integers(1, 90, n).astype(float), rng.choice(["A", "B", "C"], n)
    wait = rng.poisson(np.exp(1 + age / 60 + 0.5 * (ward == "B") - 0.4 * (ward == "C"))) + 1
    return pd.DataFrame({"visit": range(n), "opened": 1.7e9 + rng.integers(0, 3600, n), "age": age, "ward": ward, "wait": wait.astype(float)})


def errors(actual, predicted):
    return np.sqrt(np.mean((actual - predicted) ** 2)), np.mean(np.abs(actual - predicted)), np.corrcoef(actual, predicted)[0, 1] ** 2


def test_narrow_columns_far_from_zero_keep_their_slope(spark):
    x = F.col("x")
    table = spark.range(5000).select((1.7e9 + F.rand(1) * 3600).alias("x"), F.lit(20.3).alias("constant"), F.rand(2).alias("u"))
    table = table.withColumn("y", 5 + 0.01 * (x - 1.7e9) + 2 * F.col("u"))
    terms = [(c, F.col(c)) for c in ("x", "constant", "u")]
    assert ols(table, terms, F.col("y"))[()].coefficients == [pytest.approx(0.01), None, pytest.approx(2)]
    counts = poisson_irls(table, terms, F.exp(1 + (x - 1.7e9) / 3600))
    assert counts.coefficients == [pytest.approx(1 / 3600), None, pytest.approx(0, abs=1e-9)]


def test_grids_come_from_ranges():
    grid = spaced_grid({"tree_depth": Range(1, 15, "whole"), "cost_complexity": Range(-10, -1, "log10"), "min_n": Range(2, 40, "whole")}, 5)
    assert len(grid) == 125 and grid[1] == {"tree_depth": 4, "cost_complexity": 1e-10, "min_n": 2}
    assert [g["min_n"] for g in grid[::25]] == [2, 11, 21, 30, 40]
    assert Range(1, None, "whole").up_to(12).values(3) == [1, 6, 12]
    assert Range(1, 3, "whole").values(5) == [1, 2, 3] and Range(0, 1).values(1) == [0]
    with pytest.raises(ValueError):
        Range(1, None).values(3)
