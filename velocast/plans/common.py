"""Building blocks shared by the jobs: classified tables and materialised inputs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators.validation import classify_scoring, classify_training, current_rows, training_rows
from velocast.session import job_dir
from velocast.sources import tables


def classified_training(spark: SparkSession, data_dir: str, drop_leaking: bool = False) -> DataFrame:
    train = tables.demand_train(spark, data_dir)
    if drop_leaking:
        train = train.drop("casual", "registered")
    return classify_training(train)


def training_table(spark: SparkSession, data_dir: str, drop_leaking: bool = False) -> DataFrame:
    """Current, valid labelled readings (status ok)."""
    return training_rows(classified_training(spark, data_dir, drop_leaking))


def current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings not superseded by a revision, valid or not."""
    return current_rows(classified_training(spark, data_dir))


def scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings to forecast."""
    return tables.dealt(tables.demand_test(spark, data_dir), "reading_id").dropDuplicates(["reading_id"])


def classified_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_scoring(tables.demand_test(spark, data_dir))


def materialize(spark: SparkSession, df: DataFrame, folder: str, name: str, cache: bool = True) -> DataFrame:
    """Write ``df`` as parquet under ``folder`` and read it back.

    Cuts the lineage of an intermediate that later stages scan many times; a
    lost executor re-reads the written files instead of recomputing the plan.
    """
    path = os.path.join(folder, name)
    df.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    return out.cache() if cache else out


def run_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or job_dir(spark, job, uuid.uuid4().hex[:12])


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:8]}"


def no_nan(df: DataFrame, columns: list[str]) -> DataFrame:
    """NaN to NULL in the given double columns."""
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in columns})


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of the validation rules, shared by the SQL
# checks of the jobs built on them.  ``status`` holds every distinct labelled
# reading with ``status`` and ``reason``; ``current_rows`` the readings not
# superseded, with NaN as NULL; ``training_rows`` the valid current ones.

TRAINING_STATUS_SQL = """
WITH distinct_train AS (
  SELECT * FROM demand_train
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY loaded_at) = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, datetime ORDER BY loaded_at DESC, reading_id DESC) AS version_rank
  FROM distinct_train
), reasons AS (
  SELECT *,
    CASE WHEN version_rank > 1 THEN NULL
         WHEN "count" IS NULL THEN 'missing_count'
         WHEN "count" <= 0 THEN 'nonpositive_count'
         WHEN (season IS NOT NULL AND season NOT BETWEEN 1 AND 4)
           OR (holiday IS NOT NULL AND holiday NOT IN (0, 1))
           OR (workingday IS NOT NULL AND workingday NOT IN (0, 1))
           OR (weather IS NOT NULL AND weather NOT BETWEEN 1 AND 4) THEN 'bad_code'
         WHEN season IS NULL OR holiday IS NULL OR workingday IS NULL OR weather IS NULL
           OR temp IS NULL OR isnan(temp) OR atemp IS NULL OR isnan(atemp)
           OR humidity IS NULL OR windspeed IS NULL OR isnan(windspeed) THEN 'missing_value'
         WHEN humidity NOT BETWEEN 0 AND 100 OR windspeed < 0 THEN 'out_of_range'
    END AS reason
  FROM ranked
), status AS (
  SELECT *, CASE WHEN version_rank > 1 THEN 'superseded' WHEN reason IS NOT NULL THEN 'invalid' ELSE 'ok' END AS status
  FROM reasons
), current_rows AS (
  SELECT * REPLACE (CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
                    CASE WHEN isnan(atemp) THEN NULL ELSE atemp END AS atemp,
                    CASE WHEN isnan(windspeed) THEN NULL ELSE windspeed END AS windspeed)
  FROM status WHERE status <> 'superseded'
), training_rows AS (
  SELECT * FROM status WHERE status = 'ok'
)
"""

SCORING_DISTINCT_SQL = """
WITH scoring AS (
  SELECT * FROM demand_test
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY loaded_at) = 1
)
"""
