"""Structured Streaming jobs over delivered readings.

Every job reads a table as a file stream in stored (arrival) order, keeps its
progress in a checkpoint folder under the shared folder, and can be stopped
and restarted at any point.  Two patterns are used:

* Spark's own state (``dropDuplicates`` on the reading id) feeding an
  exactly-once file sink, for appends (deduplication, scoring);
* ``foreachBatch`` upserts into a keyed merge-on-read table (see
  ``operators.keyed_store``), one commit per micro-batch under a batch id
  derived from the epoch, for tables whose rows change as revisions arrive.
  A replayed epoch commits again under the same id and hides its first
  commit, so restarts neither lose nor repeat a merge.

The keyed tables hold the cross-batch state, so the results do not depend on
arrival order or batch sizes; no event-time watermark can silently drop a
reading that arrives out of order.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.operators.keyed_store import BATCH, KeyedStore
from velocast.operators.validation import classify_training, status_columns, training_reason, training_rows
from velocast.plans.common import run_folder
from velocast.plans.forecasts import basic_design, linear_fit, prediction_rows, predictor_guard
from velocast.plans.stations import HOUR_OF
from velocast.plans.tables import CURRENT_COLUMNS, batch_versions, combine_current, current_store
from velocast.sources.schemas import DEMAND_TEST, DEMAND_TRAIN
from velocast.sources.tables import table_path
from velocast.functions.columns import clamp_nonnegative

LATE_AFTER_HOURS = 48
# micro-batches between compactions of a keyed table (each adds one attempt folder)
COMPACT_EVERY = 50
_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of parquet rows at ``path`` (a file, a folder or a glob) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def table_stream_path(data_dir: str, name: str) -> str:
    """A glob matching the stored table, so a single-file table can be streamed too."""
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless configured otherwise."""
    if not spark.conf.get(_STATE_PROVIDER, None):
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a rerun resumes from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def epoch_batch(epoch_id: int) -> str:
    return f"e{epoch_id:012d}"


def compact_due(epoch_id: int) -> bool:
    return (epoch_id + 1) % COMPACT_EVERY == 0


# ---------------------------------------------------------------------------
# Appends: each reading once


def dedupe_stream(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Append each reading id once to ``folder/readings``; checkpoint in ``folder/checkpoint``."""
    use_disk_state(spark)
    out = os.path.join(folder, "readings")
    run_until_caught_up(
        source.dropDuplicates(["reading_id"]).writeStream.format("parquet").option("path", out).outputMode("append"),
        os.path.join(folder, "checkpoint"),
    )
    return spark.read.schema(source.schema).parquet(out)


def stream_dedupe_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The labelled reading stream with repeated deliveries dropped: one row per reading id."""
    folder = run_folder(spark, "stream_dedupe_readings", out_dir)
    return dedupe_stream(spark, stream_source(spark, table_stream_path(data_dir, "demand_train"), DEMAND_TRAIN), folder)


def linear_forecast_column(spark: SparkSession, data_dir: str) -> Column:
    """The least squares forecast of the labelled table as a column expression (fitted once)."""
    fit = linear_fit(spark, data_dir)
    return clamp_nonnegative(fit.predictor([c for _, c in basic_design()], guard=predictor_guard()))


def score_stream(spark: SparkSession, source: DataFrame, value: Column, folder: str) -> DataFrame:
    """Score each reading id once with ``value`` and append the forecasts to ``folder/forecasts``."""
    use_disk_state(spark)
    out = os.path.join(folder, "forecasts")
    rows = prediction_rows(source.dropDuplicates(["reading_id"]), value)
    run_until_caught_up(
        rows.writeStream.format("parquet").option("path", out).outputMode("append"),
        os.path.join(folder, "checkpoint"),
    )
    return spark.read.schema(rows.schema).parquet(out)


def stream_score_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecasts of the readings to forecast as they arrive, from a model fitted once on the labelled table."""
    folder = run_folder(spark, "stream_score_readings", out_dir)
    source = stream_source(spark, table_stream_path(data_dir, "demand_test"), DEMAND_TEST)
    return score_stream(spark, source, linear_forecast_column(spark, data_dir), folder)


# ---------------------------------------------------------------------------
# Upserts: one committed merge per micro-batch


def upsert_current_stream(spark: SparkSession, source: DataFrame, folder: str) -> KeyedStore:
    """Merge every micro-batch into the current-reading table at ``folder/current``."""
    store = current_store(spark, os.path.join(folder, "current"))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        name = epoch_batch(epoch_id)
        store.write_batches(batch_versions(batch.withColumn(BATCH, F.lit(name)), [BATCH]), [name])
        if compact_due(epoch_id):
            store.compact(combine_current)

    run_until_caught_up(source.writeStream.foreachBatch(merge), os.path.join(folder, "checkpoint"))
    return store


def stream_upsert_current_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current reading per station and hour, upserted micro-batch by micro-batch."""
    folder = run_folder(spark, "stream_upsert_current_readings", out_dir)
    source = stream_source(spark, table_stream_path(data_dir, "demand_train"), DEMAND_TRAIN)
    return upsert_current_stream(spark, source, folder).read().select(*CURRENT_COLUMNS)


def distinct_readings(rows: DataFrame) -> DataFrame:
    """One row per reading id (copies are identical, any one is kept)."""
    return rows.dropDuplicates(["reading_id"])


def readings_store(spark: SparkSession, root: str) -> KeyedStore:
    """Distinct labelled readings keyed by reading id."""
    return KeyedStore(spark, root, lambda rows: distinct_readings(rows).drop(BATCH, "_seq"))


def validation_stream(spark: SparkSession, source: DataFrame, folder: str) -> KeyedStore:
    """Check each arriving reading; invalid ones go to ``folder/quarantine`` per micro-batch,
    and every reading is added to ``folder/readings``, whose readers drop repeats."""
    store = readings_store(spark, os.path.join(folder, "readings"))
    quarantine = os.path.join(folder, "quarantine")

    def validate(batch: DataFrame, epoch_id: int) -> None:
        name = epoch_batch(epoch_id)
        invalid = batch.withColumn("reason", training_reason()).where(F.col("reason").isNotNull())
        distinct_readings(invalid).write.mode("overwrite").parquet(os.path.join(quarantine, name))
        store.upsert(name, batch)
        if compact_due(epoch_id):
            store.compact(distinct_readings)

    run_until_caught_up(source.writeStream.foreachBatch(validate), os.path.join(folder, "checkpoint"))
    return store


def classified_from_stream(store: KeyedStore) -> DataFrame:
    """Every distinct reading with its status; repeats go in the same shuffle that finds revisions."""
    return classify_training(store.rows().drop(BATCH, "_seq"))


def stream_validation_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status of every distinct labelled reading after the stream: a revision that
    arrives later marks the reading it replaces as superseded."""
    folder = run_folder(spark, "stream_validation_quarantine", out_dir)
    source = stream_source(spark, table_stream_path(data_dir, "demand_train"), DEMAND_TRAIN)
    store = validation_stream(spark, source, folder)
    return status_columns(classified_from_stream(store))


def curated_from_stream(store: KeyedStore) -> DataFrame:
    """The curated table kept by the validation stream: current, valid readings."""
    return training_rows(classified_from_stream(store))


def quarantined(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "quarantine", "*"))


# ---------------------------------------------------------------------------
# Hourly totals per system with a lateness limit


def on_time(limit_hours: int = LATE_AFTER_HOURS) -> Column:
    return F.col("loaded_at") <= F.col("hour") + F.make_dt_interval(hours=F.lit(limit_hours))


def is_open(clock: datetime, limit_hours: int) -> Column:
    """Whether an on-time reading of the row's hour may still be delivered at ``clock``."""
    return F.col("hour") + F.make_dt_interval(hours=F.lit(limit_hours)) >= F.lit(clock).cast("timestamp_ntz")


def hourly_stores(spark: SparkSession, folder: str) -> tuple[KeyedStore, KeyedStore, KeyedStore]:
    """Readings of open hours, readings of closed hours, and readings dropped as late."""
    live, closed, late = (KeyedStore(spark, os.path.join(folder, name), lambda rows: rows) for name in ("live", "closed", "late"))
    return live, closed, late


def hourly_totals_stream(spark: SparkSession, source: DataFrame, folder: str, limit_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per micro-batch: on-time readings are reduced to the latest per station-hour.

    Hours that the limit still leaves open, by the latest delivery time seen, are
    live state in ``folder/live``.  Closed hours move to ``folder/closed``, which is
    only added to; an on-time reading read after its hour has closed goes there and
    corrects it.  Readings later than the limit go to the side table ``folder/late``.
    A reading in both places counts once, so a stop between two writes does no harm.
    Returns the totals per system and hour over everything merged so far.
    """
    live, closed, late = hourly_stores(spark, folder)
    version = F.struct("loaded_at", "reading_id")
    clock: datetime | None = None

    def close_hours(name: str) -> None:
        rows = live.rows()
        if clock is not None and rows is not None:
            done = latest_per_station_hour(rows).where(~is_open(clock, limit_hours))
            closed.upsert(f"from-live-{name}", done.sortWithinPartitions("hour"))
            live.compact(lambda rows: latest_per_station_hour(rows).where(is_open(clock, limit_hours)))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        nonlocal clock
        name = epoch_batch(epoch_id)
        rows = batch.dropDuplicates(["reading_id"]).withColumn("hour", F.expr(HOUR_OF))
        rows = rows.withColumn("_on_time", on_time(limit_hours)).cache()
        try:
            newest = rows.agg(F.max("loaded_at")).first()[0]
            clock = max((t for t in (clock, newest) if t is not None), default=None)
            if clock is None:
                return
            late.upsert(name, rows.where(~F.col("_on_time")).select("reading_id", "system_id", "hour", "loaded_at"))
            latest = rows.where(F.col("_on_time")).groupBy("system_id", "hour", "station_id", "datetime").agg(
                F.max_by(F.struct("count", "reading_id", "loaded_at"), version).alias("v")
            )
            live.upsert(name, latest.where(is_open(clock, limit_hours)))
            closed.upsert(name, latest.where(~is_open(clock, limit_hours)).sortWithinPartitions("hour"))
        finally:
            rows.unpersist()
        if compact_due(epoch_id):
            close_hours(name)
            late.compact(distinct_readings)

    run_until_caught_up(source.writeStream.foreachBatch(merge), os.path.join(folder, "checkpoint"))
    close_hours(uuid.uuid4().hex[:12])
    return hourly_totals(live, closed, late)


def latest_per_station_hour(rows: DataFrame) -> DataFrame:
    """Kept rows combined by station-hour: the on-time reading with the largest (loaded_at, reading_id)."""
    return rows.groupBy("system_id", "hour", "station_id", "datetime").agg(
        F.max_by("v", F.struct("v.loaded_at", "v.reading_id")).alias("v")
    )


def hourly_totals(live: KeyedStore, closed: KeyedStore, late: KeyedStore) -> DataFrame:
    late_rows = late.rows()
    key = ["system_id", "hour"]
    parts = [rows for rows in (live.rows(), closed.rows()) if rows is not None]
    if parts:
        kept_rows = reduce(DataFrame.unionByName, parts)
    else:
        kept_rows = live.spark.createDataFrame(
            [], "system_id long, hour timestamp_ntz, station_id long, datetime timestamp_ntz, "
            "v struct<count:int, reading_id:long, loaded_at:timestamp_ntz>"
        )
    current = latest_per_station_hour(kept_rows)
    totals = current.groupBy(*key).agg(
        F.coalesce(F.sum("v.count"), F.lit(0)).cast("bigint").alias("rentals"),
        F.count(F.lit(1)).alias("readings"),
    )
    if late_rows is None:
        return totals.withColumn("late", F.lit(0).cast("bigint"))
    dropped = late_rows.groupBy(*key).agg(F.count_distinct("reading_id").alias("late"))
    return totals.join(dropped, key, "full_outer").select(
        *key,
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
    )


def stream_hourly_system_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly rentals, readings and late (dropped) readings per system from the labelled stream."""
    folder = run_folder(spark, "stream_hourly_system_totals", out_dir)
    source = stream_source(spark, table_stream_path(data_dir, "demand_train"), DEMAND_TRAIN)
    return hourly_totals_stream(spark, source, folder)


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The side table of readings dropped as later than the limit."""
    late = hourly_stores(spark, folder)[-1]
    rows = late.rows()
    return rows.dropDuplicates(["reading_id"]).drop(BATCH, "_seq") if rows is not None else None


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the final hourly totals

STREAM_HOURLY_SYSTEM_TOTALS_SQL = """
WITH readings AS (
  SELECT DISTINCT reading_id, station_id, system_id, datetime, count, loaded_at,
         date_trunc('hour', datetime) AS hour
  FROM demand_train
), flagged AS (
  SELECT *, loaded_at <= hour + INTERVAL 48 HOUR AS on_time FROM readings
), kept AS (
  SELECT * FROM flagged WHERE on_time
  QUALIFY row_number() OVER (PARTITION BY station_id, datetime ORDER BY loaded_at DESC, reading_id DESC) = 1
), totals AS (
  SELECT system_id, hour, coalesce(sum(count), 0)::BIGINT AS rentals, count(*)::BIGINT AS readings
  FROM kept GROUP BY system_id, hour
), dropped AS (
  SELECT system_id, hour, count(DISTINCT reading_id)::BIGINT AS late FROM flagged WHERE NOT on_time GROUP BY system_id, hour
)
SELECT coalesce(t.system_id, d.system_id) AS system_id, coalesce(t.hour, d.hour) AS hour,
       coalesce(t.rentals, 0)::BIGINT AS rentals, coalesce(t.readings, 0)::BIGINT AS readings,
       coalesce(d.late, 0)::BIGINT AS late
FROM totals t FULL OUTER JOIN dropped d ON t.system_id = d.system_id AND t.hour = d.hour
"""
