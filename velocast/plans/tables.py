"""Table maintenance: current readings merged day by day, and current forecasts
per reading and model.

Both tables live in a ``KeyedStore``: every merge writes only its own rows
and commits them, and the table is the reduction of the committed merges.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.operators.keyed_store import BATCH, KeyedStore
from velocast.plans.common import run_folder
from velocast.plans.forecasts import forecast_linear, forecast_poisson
from velocast.sources import tables

CURRENT_KEY = ["station_id", "datetime"]
CURRENT_COLUMNS = ["station_id", "datetime", "reading_id", "count", "loaded_at", "versions"]


def batch_versions(batch: DataFrame, by: list[str]) -> DataFrame:
    """Reduce delivered rows to one row per batch and station-hour: the latest
    reading and the distinct reading ids (kept so later merges count versions
    exactly)."""
    keep = ["station_id", "datetime", "reading_id", "count", "loaded_at"] + by
    distinct = batch.select(*keep).dropDuplicates(by + ["station_id", "datetime", "reading_id"])
    return distinct.groupBy(*by, *CURRENT_KEY).agg(
        F.max_by(F.struct("reading_id", "count", "loaded_at"), F.struct("loaded_at", "reading_id")).alias("latest"),
        F.collect_set("reading_id").alias("ids"),
    )


def combine_current(rows: DataFrame) -> DataFrame:
    """Stored current-reading rows combined by station-hour, keeping their shape:
    the latest reading and the union of reading ids seen."""
    return rows.groupBy(*CURRENT_KEY).agg(
        F.max_by(F.col("latest"), F.struct(F.col("latest.loaded_at"), F.col("latest.reading_id"))).alias("latest"),
        F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids"),
    )


def reduce_current(rows: DataFrame) -> DataFrame:
    """Current reading per station-hour over all merged batches; versions counts distinct ids."""
    return combine_current(rows).select(
        *CURRENT_KEY, "latest.reading_id", "latest.count", "latest.loaded_at",
        F.size("ids").cast("bigint").alias("versions"),
    )


def current_store(spark: SparkSession, root: str) -> KeyedStore:
    return KeyedStore(spark, root, reduce_current)


def merge_by_load_date(train: DataFrame, store: KeyedStore, stop_after: int | None = None) -> int:
    """Merge each calendar date of ``loaded_at`` in date order, one upsert per date.

    The per-date reductions of all unmerged dates are written by one job and
    committed date by date, so the commit log records the last merged date.
    Committed dates are skipped, so a restart resumes at the first unmerged
    date, except for the newest one: readings may have arrived on it since, so
    it is merged again.  ``stop_after`` ends the run after that many commits.
    Returns the number of dates merged by this call.
    """
    dated = train.withColumn(BATCH, F.date_format("loaded_at", "yyyy-MM-dd"))
    done = set(sorted(store.committed())[:-1])
    pending = dated.where(~F.col(BATCH).isin(sorted(done))) if done else dated
    dates = [r[0] for r in pending.select(BATCH).distinct().orderBy(BATCH).collect()]
    if not dates:
        return 0
    return store.write_batches(batch_versions(pending, [BATCH]), dates, stop_after)


def merge_late_revisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current reading per station and hour, merged one delivery date at a time."""
    folder = run_folder(spark, "merge_late_revisions", out_dir)
    train = tables.demand_train(spark, data_dir)
    store = current_store(spark, os.path.join(folder, "current"))
    merge_by_load_date(train, store)
    return store.read().select(*CURRENT_COLUMNS)


# ---------------------------------------------------------------------------
# Current forecasts per reading and model

FORECAST_KEY = ["reading_id", "model"]


def reduce_latest_merge(rows: DataFrame) -> DataFrame:
    """Per key, the row of the latest committed merge."""
    w = Window.partitionBy(*FORECAST_KEY).orderBy(F.desc("_seq"))
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "_seq")


def forecast_store(spark: SparkSession, root: str) -> KeyedStore:
    return KeyedStore(spark, root, reduce_latest_merge)


def upsert_forecast(store: KeyedStore, model: str, forecast: DataFrame, run: str) -> None:
    """Merge one forecast run of ``model``; its rows replace that model's earlier ones."""
    rows = forecast.select("reading_id", F.lit(model).alias("model"), "datetime", "count")
    store.upsert(f"{run}-{model}", rows)


def upsert_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current forecasts per reading and model after merging linear, Poisson, then linear again."""
    folder = run_folder(spark, "upsert_predictions", out_dir)
    store = forecast_store(spark, os.path.join(folder, "forecasts"))
    upsert_forecast(store, "linear", forecast_linear(spark, data_dir, os.path.join(folder, "linear_1")), "run1")
    upsert_forecast(store, "poisson", forecast_poisson(spark, data_dir, os.path.join(folder, "poisson_1")), "run2")
    upsert_forecast(store, "linear", forecast_linear(spark, data_dir, os.path.join(folder, "linear_2")), "run3")
    return store.read().select("reading_id", "model", "datetime", "count")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the final merged table

MERGE_LATE_REVISIONS_SQL = """
WITH ids AS (
  SELECT station_id, datetime, count(DISTINCT reading_id) AS versions
  FROM demand_train GROUP BY station_id, datetime
), ranked AS (
  SELECT station_id, datetime, reading_id, count, loaded_at,
         row_number() OVER (PARTITION BY station_id, datetime ORDER BY loaded_at DESC, reading_id DESC) AS r
  FROM demand_train
)
SELECT r.station_id, r.datetime, r.reading_id, r.count, r.loaded_at, i.versions
FROM ranked r JOIN ids i USING (station_id, datetime)
WHERE r.r = 1
"""

