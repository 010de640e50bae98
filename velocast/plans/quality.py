"""Feed-quality jobs: validation with quarantine and curated tables, and
monitoring reports on repeats, revisions, late arrivals and station references.

Validation is one window over ``(station_id, datetime)``; its result is
written once to the shared folder and the quarantine and curated tables are
derived from that written table, so the classification never runs twice.
Reports aggregate before any join so the joined side stays small.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators.validation import INVALID, SUPERSEDED, status_columns, training_rows
from velocast.plans.common import (
    SCORING_DISTINCT_SQL,
    TRAINING_STATUS_SQL,
    classified_scoring,
    classified_training,
    materialize,
    run_folder,
)
from velocast.sources import tables


@dataclass
class ValidationRun:
    status: DataFrame
    classified_path: str
    quarantine_path: str
    curated_path: str | None = None


def run_training_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> ValidationRun:
    """Classify the labelled readings; write quarantine (invalid, with reason) and curated (ok) tables."""
    folder = run_folder(spark, "validate_training_readings", out_dir)
    classified = materialize(spark, classified_training(spark, data_dir), folder, "classified", cache=False)
    quarantine = os.path.join(folder, "quarantine")
    curated = os.path.join(folder, "curated")
    classified.where(F.col("status") == INVALID).drop("status").write.mode("overwrite").parquet(quarantine)
    training_rows(classified).write.mode("overwrite").parquet(curated)
    return ValidationRun(status_columns(classified), os.path.join(folder, "classified"), quarantine, curated)


def validate_training_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct labelled reading as ok, invalid with its first failing rule, or superseded."""
    return run_training_validation(spark, data_dir, out_dir).status


def validate_scoring_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct reading to forecast as ok or invalid with its first failing rule."""
    folder = run_folder(spark, "validate_scoring_readings", out_dir)
    classified = materialize(spark, classified_scoring(spark, data_dir), folder, "classified", cache=False)
    classified.where(F.col("status") == INVALID).drop("status").write.mode("overwrite").parquet(os.path.join(folder, "quarantine"))
    return status_columns(classified)


def curate_training_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The curated labelled table: one current, valid reading per station and hour."""
    run = run_training_validation(spark, data_dir, out_dir)
    return spark.read.parquet(run.curated_path)


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system: stored rows, repeated deliveries, revised station-hours, superseded readings.

    Copies of a reading share its station and hour, so counting distinct ids
    per station-hour gives all four figures from one grouped aggregate, after a
    single shuffle.
    """
    train = tables.demand_train(spark, data_dir).select("system_id", "station_id", "datetime", "reading_id")
    per_hour = tables.dealt(train, "station_id", "datetime").groupBy("system_id", "station_id", "datetime").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("reading_id").alias("ids")
    )
    return per_hour.groupBy("system_id").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("ids")).alias("repeats"),
        F.count_if(F.col("ids") > 1).alias("revised_hours"),
        F.sum(F.col("ids") - 1).alias("superseded"),
    )


LATE_AFTER_HOURS = 48


def late_arrival_report(spark: SparkSession, data_dir: str, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per system and month: readings, late readings (delay above 48 h), share late, longest delay."""
    train = tables.demand_train(spark, data_dir).dropDuplicates(["reading_id"])
    delay_us = F.expr("timestampdiff(MICROSECOND, datetime, loaded_at)")
    rows = train.select(
        "system_id",
        F.trunc(F.to_date("datetime"), "month").alias("month"),
        delay_us.alias("delay_us"),
    )
    limit_us = late_after_hours * 3600 * 1_000_000
    return rows.groupBy("system_id", "month").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("delay_us") > limit_us).alias("late"),
        (F.count_if(F.col("delay_us") > limit_us) / F.count(F.lit(1))).alias("late_share"),
        F.floor(F.max("delay_us") / F.lit(3_600_000_000)).cast("bigint").alias("max_delay_hours"),
    )


def station_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose station is unknown, belongs to another system, or was out of service.

    Readings are first reduced to ``(source, station, system, day)`` counts, so
    the join with the station table sees one row per station-day, not per
    reading.
    """
    def per_day(df: DataFrame, source: str) -> DataFrame:
        return df.groupBy("station_id", "system_id", F.to_date("datetime").alias("day")).agg(
            F.count_distinct("reading_id").alias("readings")
        ).withColumn("source", F.lit(source))

    days = per_day(tables.demand_train(spark, data_dir), "train").unionByName(per_day(tables.demand_test(spark, data_dir), "test"))
    st = tables.stations(spark, data_dir).select(
        "station_id", F.col("system_id").alias("station_system"), "opened_on", "closed_on", F.lit(True).alias("known")
    )
    joined = days.join(st, "station_id", "left")
    issue = (
        F.when(F.col("known").isNull(), F.lit("unknown_station"))
        .when(F.col("system_id") != F.col("station_system"), F.lit("system_mismatch"))
        .when(
            (F.col("day") < F.col("opened_on")) | (F.col("closed_on").isNotNull() & (F.col("day") > F.col("closed_on"))),
            F.lit("outside_service"),
        )
    )
    flagged = joined.select("source", "station_id", issue.alias("issue"), "readings").where(F.col("issue").isNotNull())
    return flagged.groupBy("source", "station_id", "issue").agg(F.sum("readings").cast("bigint").alias("readings"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the quality jobs

VALIDATE_TRAINING_READINGS_SQL = TRAINING_STATUS_SQL + """
SELECT reading_id, station_id, datetime, status, reason FROM status
"""

VALIDATE_SCORING_READINGS_SQL = SCORING_DISTINCT_SQL + """
, reasons AS (
  SELECT *,
    CASE WHEN (season IS NOT NULL AND season NOT BETWEEN 1 AND 4)
           OR (holiday IS NOT NULL AND holiday NOT IN (0, 1))
           OR (workingday IS NOT NULL AND workingday NOT IN (0, 1))
           OR (weather IS NOT NULL AND weather NOT BETWEEN 1 AND 4) THEN 'bad_code'
         WHEN season IS NULL OR holiday IS NULL OR workingday IS NULL OR weather IS NULL
           OR temp IS NULL OR isnan(temp) OR atemp IS NULL OR isnan(atemp)
           OR humidity IS NULL OR windspeed IS NULL OR isnan(windspeed) THEN 'missing_value'
         WHEN humidity NOT BETWEEN 0 AND 100 OR windspeed < 0 THEN 'out_of_range'
    END AS reason
  FROM scoring
)
SELECT reading_id, station_id, datetime, CASE WHEN reason IS NULL THEN 'ok' ELSE 'invalid' END AS status, reason
FROM reasons
"""

CURATED_TRAINING_READINGS_SQL = TRAINING_STATUS_SQL + """
SELECT reading_id, station_id, system_id, datetime, season, holiday, workingday, weather, temp, atemp,
       humidity, windspeed, casual, registered, "count", loaded_at
FROM training_rows
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH per_hour AS (
  SELECT system_id, station_id, datetime, count(*) AS n_rows, count(DISTINCT reading_id) AS ids
  FROM demand_train GROUP BY system_id, station_id, datetime
)
SELECT system_id, CAST(sum(n_rows) AS BIGINT) AS "rows", CAST(sum(n_rows) - sum(ids) AS BIGINT) AS repeats,
       CAST(count(*) FILTER (WHERE ids > 1) AS BIGINT) AS revised_hours, CAST(sum(ids - 1) AS BIGINT) AS superseded
FROM per_hour GROUP BY system_id
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (
  SELECT system_id, CAST(date_trunc('month', datetime) AS DATE) AS month,
         epoch_us(loaded_at) - epoch_us(datetime) AS delay_us
  FROM demand_train
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY loaded_at) = 1
)
SELECT system_id, month, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE delay_us > 172800000000) AS BIGINT) AS late,
       count(*) FILTER (WHERE delay_us > 172800000000) / count(*) AS late_share,
       CAST(floor(max(delay_us) / 3600000000) AS BIGINT) AS max_delay_hours
FROM r GROUP BY system_id, month
"""

STATION_REFERENCE_CHECK_SQL = """
WITH readings AS (
  SELECT DISTINCT 'train' AS source, reading_id, station_id, system_id, CAST(datetime AS DATE) AS day FROM demand_train
  UNION ALL
  SELECT DISTINCT 'test' AS source, reading_id, station_id, system_id, CAST(datetime AS DATE) AS day FROM demand_test
), flagged AS (
  SELECT r.source, r.station_id,
    CASE WHEN s.station_id IS NULL THEN 'unknown_station'
         WHEN r.system_id <> s.system_id THEN 'system_mismatch'
         WHEN r.day < s.opened_on OR (s.closed_on IS NOT NULL AND r.day > s.closed_on) THEN 'outside_service'
    END AS issue
  FROM readings r LEFT JOIN stations s ON r.station_id = s.station_id
)
SELECT source, station_id, issue, CAST(count(*) AS BIGINT) AS readings
FROM flagged WHERE issue IS NOT NULL GROUP BY source, station_id, issue
"""
