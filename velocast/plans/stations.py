"""Station and system reports, including the approximate (sketch-based) ones.

Per-station work is keyed by station, never by system alone, so the one
system holding a large share of readings does not become one task; the
ranking window runs over per-station totals, which are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.plans.common import TRAINING_STATUS_SQL, training_table
from velocast.sources import tables

HOUR_OF = "make_timestamp_ntz(year(datetime), month(datetime), day(datetime), hour(datetime), 0, 0)"


def system_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals, readings and reporting stations per system and day."""
    rows = training_table(spark, data_dir)
    return rows.groupBy("system_id", F.to_date("datetime").alias("day")).agg(
        F.sum("count").cast("bigint").alias("rentals"),
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("station_id").alias("stations"),
    )


def station_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, total and mean rentals per station and hour of day."""
    rows = training_table(spark, data_dir)
    return rows.groupBy("station_id", F.hour("datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("count").cast("bigint").alias("total")
    ).withColumn("mean_count", F.col("total") / F.col("n"))


def top_stations_by_system(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stations of each system with the most rentals; names trimmed."""
    rows = training_table(spark, data_dir)
    totals = rows.groupBy("system_id", "station_id").agg(F.sum("count").cast("bigint").alias("total"))
    w = Window.partitionBy("system_id").orderBy(F.desc("total"), F.asc("station_id"))
    top = totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    names = tables.stations(spark, data_dir).select(
        "station_id", F.regexp_replace("station_name", r"^\s+|\s+$", "").alias("station_name")
    )
    return top.join(names, "station_id", "left").select("system_id", "rank", "station_id", "station_name", "total")


def station_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: first and last reported hour, hours reported, longest run of unreported hours."""
    def hours(df: DataFrame) -> DataFrame:
        return df.select("station_id", F.expr(HOUR_OF).alias("hour"))

    reported = hours(tables.demand_train(spark, data_dir)).unionByName(hours(tables.demand_test(spark, data_dir))).distinct()
    w = Window.partitionBy("station_id").orderBy("hour")
    gaps = reported.withColumn("prev", F.lag("hour").over(w)).withColumn(
        "gap", F.expr("timestampdiff(HOUR, prev, hour) - 1")
    )
    return gaps.groupBy("station_id").agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        F.count(F.lit(1)).alias("hours"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    )


QUANTILES = [0.1, 0.5, 0.9]


def approx_count_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of hourly rentals per system (rank error at most 1/accuracy)."""
    rows = training_table(spark, data_dir)
    q = rows.groupBy("system_id").agg(F.percentile_approx("count", QUANTILES, accuracy).alias("values"))
    return q.select("system_id", F.posexplode("values").alias("i", "value")).select(
        "system_id", F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1).alias("q"), F.col("value").cast("int")
    )


def approx_distinct_stations_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct stations reporting each day."""
    def days(df: DataFrame) -> DataFrame:
        return df.select(F.to_date("datetime").alias("day"), "station_id")

    both = days(tables.demand_train(spark, data_dir)).unionByName(days(tables.demand_test(spark, data_dir)))
    return both.groupBy("day").agg(F.approx_count_distinct("station_id", rsd).cast("double").alias("stations"))


def approx_heavy_stations(spark: SparkSession, data_dir: str, min_share: float = 0.001) -> DataFrame:
    """Stations holding at least ``min_share`` of distinct labelled readings, with their share.

    Counts are exact: partial aggregation on (station, reading) collapses
    copies map-side, and the per-station totals are small.
    """
    train = tables.demand_train(spark, data_dir)
    per_station = train.select("station_id", "reading_id").distinct().groupBy("station_id").agg(F.count(F.lit(1)).alias("readings"))
    n = per_station.agg(F.sum("readings")).first()[0] or 0
    return per_station.where(F.col("readings") >= F.lit(min_share * n)).select(
        "station_id", "readings", (F.col("readings") / F.lit(float(max(n, 1)))).alias("share")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the station jobs

SYSTEM_DAILY_TOTALS_SQL = TRAINING_STATUS_SQL + """
SELECT system_id, CAST(datetime AS DATE) AS day, CAST(sum("count") AS BIGINT) AS rentals,
       CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT station_id) AS BIGINT) AS stations
FROM training_rows GROUP BY 1, 2
"""

STATION_HOUR_PROFILE_SQL = TRAINING_STATUS_SQL + """
SELECT station_id, CAST(hour(datetime) AS INT) AS hour, CAST(count(*) AS BIGINT) AS n,
       CAST(sum("count") AS BIGINT) AS total, sum("count") / count(*) AS mean_count
FROM training_rows GROUP BY 1, 2
"""

TOP_STATIONS_BY_SYSTEM_SQL = TRAINING_STATUS_SQL + """
, totals AS (SELECT system_id, station_id, CAST(sum("count") AS BIGINT) AS total FROM training_rows GROUP BY 1, 2)
, top_ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY system_id ORDER BY total DESC, station_id) AS INT) AS rank FROM totals
)
SELECT r.system_id, r.rank, r.station_id, regexp_replace(s.station_name, '^\\s+|\\s+$', '', 'g') AS station_name, r.total
FROM top_ranked r LEFT JOIN stations s ON r.station_id = s.station_id
WHERE r.rank <= 10
"""

STATION_COVERAGE_GAPS_SQL = """
WITH hours AS (
  SELECT DISTINCT station_id, date_trunc('hour', datetime) AS hour FROM (
    SELECT station_id, datetime FROM demand_train UNION ALL SELECT station_id, datetime FROM demand_test)
), gaps AS (
  SELECT station_id, hour, date_diff('hour', lag(hour) OVER (PARTITION BY station_id ORDER BY hour), hour) - 1 AS gap
  FROM hours
)
SELECT station_id, min(hour) AS first_hour, max(hour) AS last_hour, CAST(count(*) AS BIGINT) AS hours,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM gaps GROUP BY station_id
"""

APPROX_HEAVY_STATIONS_SQL = """
WITH per_station AS (
  SELECT station_id, count(DISTINCT reading_id) AS readings FROM demand_train GROUP BY station_id
), total AS (SELECT sum(readings) AS n FROM per_station)
SELECT station_id, CAST(readings AS BIGINT) AS readings, readings / n AS share
FROM per_station, total WHERE readings >= 0.001 * n
"""
