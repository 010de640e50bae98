"""What the stack, the elastic-net path, the scoring stream and the submission writer produce."""

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from velocast.operators.features import ENCODED_PREDICTORS
from velocast.plans import files, forecasts, penalized
from velocast.streaming import readings as streams


def test_elastic_net_path_is_optimal_for_every_configuration(spark, sf0001):
    design = penalized.encoded_design(spark, sf0001).toPandas().dropna()
    x = design[list(ENCODED_PREDICTORS)].to_numpy(float)
    spread = x.std(axis=0, ddof=1)
    z = (x - x.mean(axis=0)) / np.where(spread > 1e-9, spread, 1)
    y = design["log_count"].to_numpy()
    path = penalized.elastic_net_path(spark, sf0001).toPandas()
    assert path.groupby(["penalty", "mixture"]).ngroups == penalized.ENET_LEVELS**2
    for (penalty, mixture), part in path.groupby(["penalty", "mixture"]):
        b = part.set_index("term")["estimate"][list(ENCODED_PREDICTORS)].to_numpy()
        slope = z.T @ (y - y.mean() - z @ b) / len(y) - penalty * (1 - mixture) * b
        np.testing.assert_allclose(slope[b != 0], penalty * mixture * np.sign(b[b != 0]), atol=1e-6)
        assert (np.abs(slope[b == 0]) <= penalty * mixture + 1e-6).all()


def test_scored_stream_equals_the_forecast_and_repeats_nothing(spark, sf0001, tmp_path):
    first = streams.stream_score_readings(spark, sf0001, str(tmp_path)).count()
    again = streams.stream_score_readings(spark, sf0001, str(tmp_path))  # resumes where the first run stopped
    batch = forecasts.forecast_linear(spark, sf0001).select("reading_id", F.col("count").alias("expected"))
    both = again.join(batch, "reading_id", "full").toPandas()
    assert first == again.count() == len(both) == batch.count()
    np.testing.assert_allclose(both["count"].to_numpy(float), both["expected"].to_numpy(float), rtol=1e-9)


def test_submission_text(spark, sf0001, tmp_path):
    found = files.write_predictions_csv(spark, sf0001, str(tmp_path)).toPandas()
    batch = forecasts.forecast_linear(spark, sf0001).toPandas()
    parts = [open(p, encoding="utf-8").read().splitlines() for p in glob.glob(str(tmp_path / "submission" / "*.csv"))]
    assert parts and all(p[0] == "reading_id,station_id,datetime,count" for p in parts if p)
    assert sum(len(p) - 1 for p in parts if p) == len(found) == len(batch)
    assert sum(line.endswith(",NA") for p in parts for line in p) == batch["count"].isna().sum()
    one, other = (t.sort_values("reading_id").reset_index(drop=True) for t in (found, batch))
    assert one["datetime"].equals(other["datetime"])
    np.testing.assert_allclose(one["count"].to_numpy(float), other["count"].to_numpy(float))
