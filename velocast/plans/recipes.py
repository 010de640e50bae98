"""Feature jobs: the basic and encoded recipes, their statistics, factor levels and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.functions.columns import CODED_COLUMNS
from velocast.operators.features import BASIC_PREDICTORS, ENCODED_PREDICTORS, EncodedRecipe, design_columns
from velocast.operators.recipe import basic_recipe, encoded_recipe
from velocast.operators.tuning import fold_assignments
from velocast.plans.common import TRAINING_STATUS_SQL, current_table, scoring_table, training_table
from velocast.sources import tables


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic recipe over the current readings: nine predictors and the raw count."""
    rows = current_table(spark, data_dir)
    return basic_recipe().fit(rows).transform(rows).select("reading_id", *BASIC_PREDICTORS, "count")


def recipe_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample standard deviation and row count of each encoded predictor on training rows."""
    design = design_columns(training_table(spark, data_dir, drop_leaking=True))
    return EncodedRecipe().fit(design).statistics(spark)


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows standardised with their own statistics, with ``log_count``."""
    rows = training_table(spark, data_dir, drop_leaking=True)
    out = encoded_recipe().fit(rows).transform(rows)
    return out.select("reading_id", *ENCODED_PREDICTORS, F.log(F.col("count").cast("double")).alias("log_count"))


def encoded_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings to forecast, encoded with statistics learned from training rows only."""
    recipe = encoded_recipe().fit(training_table(spark, data_dir, drop_leaking=True))
    return recipe.transform(scoring_table(spark, data_dir)).select("reading_id", *ENCODED_PREDICTORS)


def infer_factor_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct observed codes of each coded column in numeric order, with their rank."""
    train = tables.demand_train(spark, data_dir)
    stacked = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("code")) for c in CODED_COLUMNS])).alias("p")
    ).select("p.column", "p.code")
    levels = stacked.where(F.col("code").isNotNull()).distinct()
    w = Window.partitionBy("column").orderBy("code")
    return levels.select("column", F.col("code").cast("string").alias("level"), F.row_number().over(w).cast("int").alias("position"))


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-based fold of every training row for 2, 5 and 20 folds."""
    return fold_assignments(training_table(spark, data_dir).select("reading_id"), (2, 5, 20))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the recipe jobs

_LABELS_SQL = """
  CASE season WHEN 1 THEN 'Spring' WHEN 2 THEN 'Summer' WHEN 3 THEN 'Fall' WHEN 4 THEN 'Winter' END AS season,
  CASE holiday WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END AS holiday,
  CASE workingday WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END AS workingday,
  CASE weather WHEN 1 THEN 'Sunny' WHEN 2 THEN 'Mist' WHEN 3 THEN 'Rain' WHEN 4 THEN 'Rain' END AS weather"""

BASIC_FEATURES_SQL = TRAINING_STATUS_SQL + f"""
SELECT reading_id, {_LABELS_SQL},
  temp, atemp, humidity, windspeed, CAST(hour(datetime) AS INT) AS hour, "count"
FROM current_rows
"""

_DESIGN_SQL = """
  CAST(CASE WHEN isnan(temp) THEN NULL ELSE temp END AS DOUBLE) AS temp,
  CAST(CASE WHEN isnan(atemp) THEN NULL ELSE atemp END AS DOUBLE) AS atemp,
  CAST(humidity AS DOUBLE) AS humidity,
  CAST(CASE WHEN isnan(windspeed) THEN NULL ELSE windspeed END AS DOUBLE) AS windspeed,
  CAST(hour(datetime) AS DOUBLE) AS hour,
  CASE WHEN season BETWEEN 1 AND 4 THEN CASE WHEN season = 2 THEN 1.0 ELSE 0.0 END END AS season_Summer,
  CASE WHEN season BETWEEN 1 AND 4 THEN CASE WHEN season = 3 THEN 1.0 ELSE 0.0 END END AS season_Fall,
  CASE WHEN season BETWEEN 1 AND 4 THEN CASE WHEN season = 4 THEN 1.0 ELSE 0.0 END END AS season_Winter,
  CASE WHEN holiday IN (0, 1) THEN CAST(holiday AS DOUBLE) END AS holiday_Yes,
  CASE WHEN workingday IN (0, 1) THEN CAST(workingday AS DOUBLE) END AS workingday_Yes,
  CASE WHEN weather BETWEEN 1 AND 4 THEN CASE WHEN weather = 2 THEN 1.0 ELSE 0.0 END END AS weather_Mist,
  CASE WHEN weather BETWEEN 1 AND 4 THEN CASE WHEN weather IN (3, 4) THEN 1.0 ELSE 0.0 END END AS weather_Rain"""

_ENCODED = ["temp", "atemp", "humidity", "windspeed", "hour", "season_Summer", "season_Fall", "season_Winter",
            "holiday_Yes", "workingday_Yes", "weather_Mist", "weather_Rain"]

_STATS_SQL = ",\n".join(f"  avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in _ENCODED)

_TRAIN_DESIGN_SQL = TRAINING_STATUS_SQL + f"""
, design AS (SELECT reading_id, "count", {_DESIGN_SQL} FROM training_rows)
, stats AS (SELECT count(*) AS n, {_STATS_SQL} FROM design)
"""

RECIPE_STATISTICS_SQL = _TRAIN_DESIGN_SQL + "\n UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", m_{c} AS mean, s_{c} AS sd, CAST(n AS BIGINT) AS n FROM stats" for c in _ENCODED
)

_STANDARDIZED_SQL = ",\n".join(
    f"  CASE WHEN s_{c} = 0 THEN CASE WHEN d.{c} IS NOT NULL THEN 0.0 END ELSE (d.{c} - m_{c}) / s_{c} END AS {c}" for c in _ENCODED
)

ENCODED_FEATURES_SQL = _TRAIN_DESIGN_SQL + f"""
SELECT d.reading_id, {_STANDARDIZED_SQL}, ln(d."count") AS log_count
FROM design d, stats
"""

ENCODED_SCORING_FEATURES_SQL = _TRAIN_DESIGN_SQL + f"""
, scoring AS (
  SELECT * FROM demand_test QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY loaded_at) = 1
), scoring_design AS (SELECT reading_id, {_DESIGN_SQL} FROM scoring)
SELECT d.reading_id, {_STANDARDIZED_SQL}
FROM scoring_design d, stats
"""

INFER_FACTOR_LEVELS_SQL = """
WITH codes AS (
  SELECT DISTINCT 'season' AS "column", season AS code FROM demand_train WHERE season IS NOT NULL
  UNION ALL SELECT DISTINCT 'holiday', holiday FROM demand_train WHERE holiday IS NOT NULL
  UNION ALL SELECT DISTINCT 'workingday', workingday FROM demand_train WHERE workingday IS NOT NULL
  UNION ALL SELECT DISTINCT 'weather', weather FROM demand_train WHERE weather IS NOT NULL
)
SELECT "column", CAST(code AS VARCHAR) AS level,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY code) AS INT) AS position
FROM codes
"""

ASSIGN_FOLDS_SQL = TRAINING_STATUS_SQL + """
SELECT reading_id, CAST(v AS INT) AS v,
       CAST(CAST('0x' || substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 8) AS BIGINT) % v AS INT) AS fold
FROM training_rows, (SELECT unnest([2, 5, 20]) AS v)
"""
