"""Delimited-text jobs: loading readings delivered as headed CSV and writing a
forecast in the submission format.

Loads declare the schema instead of inferring it (inference reads the data
twice and guesses types per file); a line with a field that does not parse
as its type is rejected whole and written to a quarantine folder, never
turned into NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.plans.common import run_folder
from velocast.plans.forecasts import forecast_linear
from velocast.sources.delimited import read_delimited, read_predictions, write_delimited
from velocast.sources.schemas import DEMAND_TEST, DEMAND_TRAIN

DOUBLE_COLUMNS = ["temp", "atemp", "windspeed"]


def load_readings_csv(spark: SparkSession, path: str, schema, quarantine_dir: str) -> DataFrame:
    """Rows of headed CSV at ``path`` under ``schema``; NA and empty fields are NULL,
    NaN becomes NULL, and rejected lines go to ``quarantine_dir`` as parquet."""
    rows, rejected = read_delimited(spark, path, schema, f"{quarantine_dir}-parsed")
    rejected.write.mode("overwrite").parquet(quarantine_dir)
    present = [c for c in DOUBLE_COLUMNS if c in rows.columns]
    return rows.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in present})


def load_training_csv_from(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Labelled readings from headed CSV with the declared labelled schema."""
    folder = run_folder(spark, "load_training_csv", out_dir)
    return load_readings_csv(spark, path, DEMAND_TRAIN, os.path.join(folder, "rejected"))


def load_scoring_csv_from(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Readings to forecast from headed CSV with the declared scoring schema."""
    folder = run_folder(spark, "load_scoring_csv", out_dir)
    return load_readings_csv(spark, path, DEMAND_TEST, os.path.join(folder, "rejected"))


def rejected_lines(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The quarantined lines of a load."""
    return spark.read.parquet(quarantine_dir)


def write_predictions_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the least squares forecast as submission text and read it back.

    The output folder is replaced on every write; the header is
    reading_id,station_id,datetime,count, the datetime text is kept as
    delivered and NULL is written as NA."""
    folder = run_folder(spark, "write_predictions_csv", out_dir)
    forecast = forecast_linear(spark, data_dir, os.path.join(folder, "forecast"))
    path = os.path.join(folder, "submission")
    write_delimited(forecast.select("reading_id", "station_id", "datetime", "count"), path)
    return read_predictions(spark, path)
