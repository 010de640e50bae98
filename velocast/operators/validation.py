"""Reading validation: revisions, repeats and rule checks.

A station-hour may be delivered more than once: exact repeats carry the same
``reading_id``; revisions carry a new ``reading_id`` and a later
``loaded_at``.  One window over ``(station_id, datetime)``, sorted by
``reading_id``, finds the current reading of every station-hour and the repeats,
so the whole classification costs a single shuffle and a single sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.sources.tables import dealt

OK = "ok"
INVALID = "invalid"
SUPERSEDED = "superseded"

CONTEXT_COLUMNS = ["season", "holiday", "workingday", "weather", "temp", "atemp", "humidity", "windspeed"]
_DOUBLE_CONTEXT = ["temp", "atemp", "windspeed"]


def _missing(name: str) -> Column:
    c = F.col(name)
    if name in _DOUBLE_CONTEXT:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def bad_code() -> Column:
    """A coded column holds a value outside its declared codes (NULL is not bad)."""
    return (
        (F.col("season").isNotNull() & ~F.col("season").between(1, 4))
        | (F.col("holiday").isNotNull() & ~F.col("holiday").isin(0, 1))
        | (F.col("workingday").isNotNull() & ~F.col("workingday").isin(0, 1))
        | (F.col("weather").isNotNull() & ~F.col("weather").between(1, 4))
    )


def missing_value() -> Column:
    expr = F.lit(False)
    for name in CONTEXT_COLUMNS:
        expr = expr | _missing(name)
    return expr


def out_of_range() -> Column:
    return ~F.col("humidity").between(0, 100) | (F.col("windspeed") < 0)


def context_reason() -> Column:
    """First failing context rule: bad_code, missing_value, out_of_range; else NULL."""
    return (
        F.when(bad_code(), F.lit("bad_code"))
        .when(missing_value(), F.lit("missing_value"))
        .when(out_of_range(), F.lit("out_of_range"))
    )


def training_reason() -> Column:
    """First failing rule of a labelled reading, label rules first."""
    return (
        F.when(F.col("count").isNull(), F.lit("missing_count"))
        .when(F.col("count") <= 0, F.lit("nonpositive_count"))
        .otherwise(context_reason())
    )


def classify_training(train: DataFrame) -> DataFrame:
    """Every distinct labelled reading with ``status`` and ``reason`` appended.

    ``superseded``: another reading of the same station and hour has a larger
    ``(loaded_at, reading_id)``.  Otherwise ``invalid`` when a rule fails, else
    ``ok``.  All delivered columns are kept unchanged.
    """
    key = ["station_id", "datetime"]
    # a hash in front settles nearly every comparison of the sort
    rows = dealt(train, *key).withColumn("_hash", F.xxhash64(*key))
    order = Window.partitionBy("_hash", *key).orderBy("reading_id", F.desc("loaded_at"))
    version, reading = F.struct("loaded_at", "reading_id"), F.struct("reading_id")
    latest = F.max(version).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    repeated = F.lag(reading).over(order).eqNullSafe(reading)
    distinct = rows.withColumns({"_superseded": version < latest, "_repeated": repeated}).where(~F.col("_repeated"))
    reason = training_reason()
    return distinct.select(
        *train.columns,
        F.when(F.col("_superseded"), F.lit(SUPERSEDED))
        .when(reason.isNotNull(), F.lit(INVALID))
        .otherwise(F.lit(OK))
        .alias("status"),
        F.when(~F.col("_superseded"), reason).alias("reason"),
    )


def classify_scoring(test: DataFrame) -> DataFrame:
    """Every distinct reading to forecast with ``status`` and ``reason`` appended."""
    reason = context_reason()
    return test.dropDuplicates(["reading_id"]).select(
        *test.columns,
        F.when(reason.isNotNull(), F.lit(INVALID)).otherwise(F.lit(OK)).alias("status"),
        reason.alias("reason"),
    )


def status_columns(classified: DataFrame) -> DataFrame:
    return classified.select("reading_id", "station_id", "datetime", "status", "reason")


def training_rows(classified: DataFrame) -> DataFrame:
    """Current, valid labelled readings with their delivered columns."""
    return classified.where(F.col("status") == OK).drop("status", "reason")


def current_rows(classified: DataFrame) -> DataFrame:
    """Readings that no revision supersedes, valid or not."""
    return classified.where(F.col("status") != SUPERSEDED).drop("status", "reason")
