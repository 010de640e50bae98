"""Profiles and type inference of tables that nobody has described."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from velocast.operators.profiling import few_levels, table_profile


@pytest.fixture(scope="module")
def parcels(spark):
    """Made-up parcels with gaps, NaN, an empty column and a text column with many values."""
    rng = np.random.default_rng(2)
    rows = [
        (i, None if i % 9 == 0 else float("nan") if i % 7 == 0 else float(rng.normal(5, 2)), i % 4, ["box", "Box ", None, "bag"][i % 4], f"street {i}", None, dt.date(2024, 1, 1 + i % 28), 3.5)
        for i in range(120)
    ]
    return rows, spark.createDataFrame(rows, "parcel_id long, weight double, zone int, kind string, street string, note string, sent date, rate double").repartition(5)


def test_profile_of_any_table(parcels):
    rows, table = parcels
    got = table_profile(table, codes=["zone"]).toPandas()
    plain = pd.DataFrame([r[1:] for r in rows], columns=table.columns[1:])
    value = {(r.panel, r.x, r.y): r.value for r in got[got["panel"] != "histogram"].itertuples()}
    assert value["overview", "rows", None] == 120 and value["overview", "columns", None] == 7
    assert value["overview", "discrete_columns", None] == 4 and value["overview", "all_missing_columns", None] == 1
    assert value["overview", "missing_cells", None] == plain.isna().sum().sum()
    assert value["bar", "kind", "Box "] == 30 and value["bar", "kind", None] == 30 and value["bar", "zone", "3"] == 30
    assert not {"street", "note"} & set(got.loc[got["panel"] != "overview", "x"])
    whole = plain.dropna(subset=["weight", "kind"])
    expected = np.corrcoef(whole["weight"], whole["zone"] == 1)[0, 1]
    assert value["correlation", "weight", "zone_1"] == pytest.approx(expected) == value["correlation", "zone_1", "weight"]
    assert pd.isna(value["correlation", "weight", "rate"]) and ("correlation", "zone_2", "weight") not in value
    bins = got[(got["panel"] == "histogram") & (got["x"] == "weight")]
    counts, edges = np.histogram(plain["weight"].dropna(), 30)
    assert bins["value"].sum() == counts.sum()
    np.testing.assert_allclose(bins.sort_values("bin")["lo"], edges[:-1][counts > 0])
    assert got[(got["panel"] == "histogram") & (got["x"] == "rate")][["lo", "hi", "value"]].values.tolist() == [[3.5, 3.5, 120.0]]


def test_levels_are_listed_up_to_the_limit(parcels):
    table = parcels[1]
    assert few_levels(table, ["kind", "street", "note"], 3) == {"kind": ["Box ", "bag", "box"]}
    assert few_levels(table, ["kind"], 2) == {} == few_levels(table, [], 5)


def test_empty_table_has_an_overview(parcels):
    got = table_profile(parcels[1].limit(0)).toPandas()
    assert set(got["panel"]) == {"overview"} and got.set_index("x")["value"]["rows"] == 0
