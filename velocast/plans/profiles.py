"""Profile and demand-shape reports over the labelled readings.

The profile panels run over the *current* readings (no revision supersedes
them), valid or not, with NaN treated as missing; the demand-shape reports
run over the training rows (current and valid).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.columns import CODED_COLUMNS, YES_NO_LABELS, label_factor
from velocast.operators.features import basic_columns
from velocast.operators.profiling import column_kinds, correlations, density_2d, histograms, level_counts, overview, table_profile
from velocast.sources.tables import read_table
from velocast.plans.common import TRAINING_STATUS_SQL, current_table, materialize, no_nan, run_folder, training_table

CONTINUOUS = ["temp", "atemp", "humidity", "windspeed", "casual", "registered", "count"]
OVERVIEW_COLUMNS = ["datetime", "season", "holiday", "workingday", "weather", "temp", "atemp", "humidity", "windspeed", "casual", "registered", "count"]
DOUBLES = ["temp", "atemp", "windspeed"]


def current_profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return no_nan(current_table(spark, data_dir), DOUBLES)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, column kinds, all-missing columns, complete rows and missing cells."""
    rows = current_profile_rows(spark, data_dir).select(*OVERVIEW_COLUMNS)
    return overview(rows, column_kinds(rows.schema, CODED_COLUMNS))


def _correlation(rows: DataFrame) -> DataFrame:
    complete = F.lit(True)
    for c in CONTINUOUS + CODED_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    rows = rows.where(complete)
    levels = rows.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in CODED_COLUMNS]).first()
    variables = {c: F.col(c) for c in CONTINUOUS}
    for c in CODED_COLUMNS:
        for code in levels[c] or []:
            variables[f"{c}_{code}"] = (F.col(c) == F.lit(code)).cast("double")
    return correlations(rows, variables)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the continuous columns and an indicator of every raw code."""
    return _correlation(current_profile_rows(spark, data_dir))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw code of each coded column."""
    return level_counts(current_profile_rows(spark, data_dir), CODED_COLUMNS)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of every continuous column."""
    return histograms(current_profile_rows(spark, data_dir), CONTINUOUS)


def weather_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings per raw weather code, NULL as its own row."""
    return current_table(spark, data_dir).groupBy("weather").agg(F.count(F.lit(1)).alias("n"))


SCATTER_PAIRS = {"registered": ("registered", "count"), "temp": ("temp", "count")}


def count_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 x 30 binned counts of rentals against registered rentals and against temperature."""
    return density_2d(current_profile_rows(spark, data_dir), SCATTER_PAIRS)


def profile_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four profile panels as one long table tagged by ``panel``."""
    rows = current_profile_rows(spark, data_dir).cache()
    try:
        nd = F.lit(None).cast("double")
        ns = F.lit(None).cast("string")
        corr = _correlation(rows).select(
            F.lit("correlation").alias("panel"), F.col("column_x").alias("x"), F.col("column_y").alias("y"),
            nd.alias("lo"), nd.alias("hi"), nd.alias("ylo"), nd.alias("yhi"), F.col("r").alias("value"),
        )
        hist = histograms(rows, CONTINUOUS).select(
            F.lit("histogram").alias("panel"), F.col("column").alias("x"), ns.alias("y"),
            "lo", "hi", nd.alias("ylo"), nd.alias("yhi"), F.col("n").cast("double").alias("value"),
        )
        temp = density_2d(rows, {"temp": SCATTER_PAIRS["temp"]}).select(
            F.lit("temp").alias("panel"), F.lit("temp").alias("x"), F.lit("count").alias("y"),
            "lo", "hi", "ylo", "yhi", F.col("n").cast("double").alias("value"),
        )
        bar = level_counts(rows, CODED_COLUMNS).select(
            F.lit("bar").alias("panel"), F.col("column").alias("x"), F.col("level").alias("y"),
            nd.alias("lo"), nd.alias("hi"), nd.alias("ylo"), nd.alias("yhi"), F.col("n").cast("double").alias("value"),
        )
        out = corr.unionByName(hist).unionByName(temp).unionByName(bar)
        return _written(spark, out)
    finally:
        rows.unpersist()


FEED_TABLES = ["systems", "stations", "demand_test", "station_status"]


def profile_feed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each table that comes with the labelled readings, one row per value of its first column."""
    folder = run_folder(spark, "profile_feed_tables", None)
    out = None
    for name in FEED_TABLES:
        rows = read_table(spark, data_dir, name)
        rows = materialize(spark, rows.dropDuplicates(rows.columns[:1]), folder, name, cache=False)
        part = table_profile(rows, CODED_COLUMNS).select(F.lit(name).alias("table"), "*")
        out = part if out is None else out.unionByName(part)
    return materialize(spark, out, folder, "profiles", cache=False)


def _written(spark: SparkSession, df: DataFrame) -> DataFrame:
    return materialize(spark, df, run_folder(spark, "profile_training_table", None), "profile", cache=False)


def hourly_demand_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rentals by hour of day on working and non-working days."""
    rows = training_table(spark, data_dir)
    g = rows.groupBy(F.hour("datetime").alias("hour"), label_factor("workingday", YES_NO_LABELS).alias("workingday"))
    return g.agg(F.count(F.lit(1)).alias("n"), F.sum("count").cast("bigint").alias("total")).withColumn(
        "mean_count", F.col("total") / F.col("n")
    )


def weather_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean rentals and mean temperature per season and weather label."""
    basic = basic_columns()
    rows = training_table(spark, data_dir)
    return rows.groupBy(basic["season"].alias("season"), basic["weather"].alias("weather")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("count").alias("mean_count"), F.avg("temp").alias("mean_temp")
    )


def casual_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casual and registered rentals and the casual share by hour and working-day code."""
    rows = current_table(spark, data_dir).where(
        F.col("casual").isNotNull() & F.col("registered").isNotNull() & F.col("workingday").isin(0, 1)
    )
    g = rows.groupBy(F.hour("datetime").alias("hour"), F.col("workingday")).agg(
        F.sum("casual").cast("bigint").alias("casual"), F.sum("registered").cast("bigint").alias("registered")
    )
    tot = F.col("casual") + F.col("registered")
    return g.withColumn("share", F.when(tot != 0, F.col("casual") / tot))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the profile jobs

TABLE_OVERVIEW_SQL = TRAINING_STATUS_SQL + """
, agg AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE datetime IS NOT NULL AND season IS NOT NULL AND holiday IS NOT NULL
           AND workingday IS NOT NULL AND weather IS NOT NULL AND temp IS NOT NULL AND atemp IS NOT NULL
           AND humidity IS NOT NULL AND windspeed IS NOT NULL AND casual IS NOT NULL AND registered IS NOT NULL
           AND "count" IS NOT NULL) AS complete,
         [count(datetime), count(season), count(holiday), count(workingday), count(weather), count(temp),
          count(atemp), count(humidity), count(windspeed), count(casual), count(registered), count("count")] AS nn
  FROM current_rows
)
SELECT 'rows' AS metric, CAST(n AS BIGINT) AS value FROM agg
UNION ALL SELECT 'columns', 12 UNION ALL SELECT 'discrete_columns', 4 UNION ALL SELECT 'continuous_columns', 8
UNION ALL SELECT 'all_missing_columns', CAST(len(list_filter(nn, lambda x: x = 0)) AS BIGINT) FROM agg
UNION ALL SELECT 'complete_rows', CAST(complete AS BIGINT) FROM agg
UNION ALL SELECT 'missing_cells', CAST(12 * n - list_sum(nn) AS BIGINT) FROM agg
UNION ALL SELECT 'total_cells', CAST(12 * n AS BIGINT) FROM agg
"""

CATEGORY_FREQUENCIES_SQL = TRAINING_STATUS_SQL + """
SELECT 'season' AS "column", CAST(season AS VARCHAR) AS level, CAST(count(*) AS BIGINT) AS n FROM current_rows GROUP BY season
UNION ALL SELECT 'holiday', CAST(holiday AS VARCHAR), CAST(count(*) AS BIGINT) FROM current_rows GROUP BY holiday
UNION ALL SELECT 'workingday', CAST(workingday AS VARCHAR), CAST(count(*) AS BIGINT) FROM current_rows GROUP BY workingday
UNION ALL SELECT 'weather', CAST(weather AS VARCHAR), CAST(count(*) AS BIGINT) FROM current_rows GROUP BY weather
"""

WEATHER_COUNTS_SQL = TRAINING_STATUS_SQL + """
SELECT weather, CAST(count(*) AS BIGINT) AS n FROM current_rows GROUP BY weather
"""

_LONG_CONTINUOUS_SQL = """
, long AS (
  SELECT 'temp' AS "column", CAST(temp AS DOUBLE) AS v FROM current_rows
  UNION ALL SELECT 'atemp', CAST(atemp AS DOUBLE) FROM current_rows
  UNION ALL SELECT 'humidity', CAST(humidity AS DOUBLE) FROM current_rows
  UNION ALL SELECT 'windspeed', CAST(windspeed AS DOUBLE) FROM current_rows
  UNION ALL SELECT 'casual', CAST(casual AS DOUBLE) FROM current_rows
  UNION ALL SELECT 'registered', CAST(registered AS DOUBLE) FROM current_rows
  UNION ALL SELECT 'count', CAST("count" AS DOUBLE) FROM current_rows
), bounds AS (SELECT "column", min(v) AS lo, max(v) AS hi FROM long WHERE v IS NOT NULL GROUP BY "column")
, binned AS (
  SELECT l."column", b.lo, b.hi,
         CASE WHEN b.hi = b.lo THEN 1 ELSE CAST(least(floor(30.0 * (l.v - b.lo) / (b.hi - b.lo)) + 1, 30) AS INT) END AS bin
  FROM long l JOIN bounds b USING ("column") WHERE l.v IS NOT NULL
)
, histogram AS (
  SELECT "column", bin,
         CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * ((hi - lo) / 30) END AS lo,
         CASE WHEN hi = lo THEN hi ELSE lo + bin * ((hi - lo) / 30) END AS hi,
         CAST(count(*) AS BIGINT) AS n
  FROM binned GROUP BY "column", bin, lo, hi
)
"""

NUMERIC_HISTOGRAMS_SQL = TRAINING_STATUS_SQL + _LONG_CONTINUOUS_SQL + """
SELECT "column", bin, lo, hi, n FROM histogram
"""

_DENSITY_SQL = """
, pairs AS (
  SELECT 'registered' AS pair, CAST(registered AS DOUBLE) AS x, CAST("count" AS DOUBLE) AS y FROM current_rows
    WHERE registered IS NOT NULL AND "count" IS NOT NULL
  UNION ALL
  SELECT 'temp', CAST(temp AS DOUBLE), CAST("count" AS DOUBLE) FROM current_rows WHERE temp IS NOT NULL AND "count" IS NOT NULL
), pb AS (SELECT pair, min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM pairs GROUP BY pair)
, cells AS (
  SELECT p.pair, pb.xlo, pb.xhi, pb.ylo, pb.yhi,
         CASE WHEN pb.xhi = pb.xlo THEN 1 ELSE CAST(least(floor(30.0 * (p.x - pb.xlo) / (pb.xhi - pb.xlo)) + 1, 30) AS INT) END AS xbin,
         CASE WHEN pb.yhi = pb.ylo THEN 1 ELSE CAST(least(floor(30.0 * (p.y - pb.ylo) / (pb.yhi - pb.ylo)) + 1, 30) AS INT) END AS ybin
  FROM pairs p JOIN pb USING (pair)
), density AS (
  SELECT pair, xbin, ybin,
         CASE WHEN xhi = xlo THEN xlo ELSE xlo + (xbin - 1) * ((xhi - xlo) / 30) END AS lo,
         CASE WHEN xhi = xlo THEN xhi ELSE xlo + xbin * ((xhi - xlo) / 30) END AS hi,
         CASE WHEN yhi = ylo THEN ylo ELSE ylo + (ybin - 1) * ((yhi - ylo) / 30) END AS ylo,
         CASE WHEN yhi = ylo THEN yhi ELSE ylo + ybin * ((yhi - ylo) / 30) END AS yhi,
         CAST(count(*) AS BIGINT) AS n
  FROM cells GROUP BY pair, xbin, ybin, xlo, xhi, ylo, yhi
)
"""

COUNT_SCATTER_DENSITY_SQL = TRAINING_STATUS_SQL + _DENSITY_SQL + """
SELECT pair, xbin, ybin, lo, hi, ylo, yhi, n FROM density
"""

_CORRELATION_SQL = """
, comp AS (
  SELECT row_number() OVER () AS rid, * FROM current_rows
  WHERE temp IS NOT NULL AND atemp IS NOT NULL AND humidity IS NOT NULL AND windspeed IS NOT NULL
    AND casual IS NOT NULL AND registered IS NOT NULL AND "count" IS NOT NULL AND season IS NOT NULL
    AND holiday IS NOT NULL AND workingday IS NOT NULL AND weather IS NOT NULL
), vars AS (
  SELECT rid, 'temp' AS var, CAST(temp AS DOUBLE) AS v FROM comp
  UNION ALL SELECT rid, 'atemp', CAST(atemp AS DOUBLE) FROM comp
  UNION ALL SELECT rid, 'humidity', CAST(humidity AS DOUBLE) FROM comp
  UNION ALL SELECT rid, 'windspeed', CAST(windspeed AS DOUBLE) FROM comp
  UNION ALL SELECT rid, 'casual', CAST(casual AS DOUBLE) FROM comp
  UNION ALL SELECT rid, 'registered', CAST(registered AS DOUBLE) FROM comp
  UNION ALL SELECT rid, 'count', CAST("count" AS DOUBLE) FROM comp
  UNION ALL SELECT c.rid, 'season_' || l.code, CASE WHEN c.season = l.code THEN 1.0 ELSE 0.0 END
    FROM comp c, (SELECT DISTINCT season AS code FROM comp) l
  UNION ALL SELECT c.rid, 'holiday_' || l.code, CASE WHEN c.holiday = l.code THEN 1.0 ELSE 0.0 END
    FROM comp c, (SELECT DISTINCT holiday AS code FROM comp) l
  UNION ALL SELECT c.rid, 'workingday_' || l.code, CASE WHEN c.workingday = l.code THEN 1.0 ELSE 0.0 END
    FROM comp c, (SELECT DISTINCT workingday AS code FROM comp) l
  UNION ALL SELECT c.rid, 'weather_' || l.code, CASE WHEN c.weather = l.code THEN 1.0 ELSE 0.0 END
    FROM comp c, (SELECT DISTINCT weather AS code FROM comp) l
), correlation AS (
  SELECT a.var AS column_x, b.var AS column_y,
         CASE WHEN min(a.v) = max(a.v) OR min(b.v) = max(b.v) THEN NULL
              WHEN a.var = b.var THEN 1.0
              ELSE greatest(-1.0, least(1.0, corr(a.v, b.v))) END AS r
  FROM vars a JOIN vars b USING (rid) GROUP BY a.var, b.var
)
"""

CORRELATION_MATRIX_SQL = TRAINING_STATUS_SQL + _CORRELATION_SQL + """
SELECT column_x, column_y, r FROM correlation
"""

PROFILE_TRAINING_TABLE_SQL = TRAINING_STATUS_SQL + _LONG_CONTINUOUS_SQL + _DENSITY_SQL + _CORRELATION_SQL + """
SELECT 'correlation' AS panel, column_x AS x, column_y AS y, CAST(NULL AS DOUBLE) AS lo, CAST(NULL AS DOUBLE) AS hi,
       CAST(NULL AS DOUBLE) AS ylo, CAST(NULL AS DOUBLE) AS yhi, r AS value FROM correlation
UNION ALL SELECT 'histogram', "column", NULL, lo, hi, NULL, NULL, CAST(n AS DOUBLE) FROM histogram
UNION ALL SELECT 'temp', 'temp', 'count', lo, hi, ylo, yhi, CAST(n AS DOUBLE) FROM density WHERE pair = 'temp'
UNION ALL SELECT 'bar', 'season', CAST(season AS VARCHAR), NULL, NULL, NULL, NULL, CAST(count(*) AS DOUBLE) FROM current_rows GROUP BY season
UNION ALL SELECT 'bar', 'holiday', CAST(holiday AS VARCHAR), NULL, NULL, NULL, NULL, CAST(count(*) AS DOUBLE) FROM current_rows GROUP BY holiday
UNION ALL SELECT 'bar', 'workingday', CAST(workingday AS VARCHAR), NULL, NULL, NULL, NULL, CAST(count(*) AS DOUBLE) FROM current_rows GROUP BY workingday
UNION ALL SELECT 'bar', 'weather', CAST(weather AS VARCHAR), NULL, NULL, NULL, NULL, CAST(count(*) AS DOUBLE) FROM current_rows GROUP BY weather
"""

HOURLY_DEMAND_CURVE_SQL = TRAINING_STATUS_SQL + """
SELECT CAST(hour(datetime) AS INT) AS hour, CASE workingday WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END AS workingday,
       CAST(count(*) AS BIGINT) AS n, CAST(sum("count") AS BIGINT) AS total, sum("count") / count(*) AS mean_count
FROM training_rows GROUP BY 1, 2
"""

WEATHER_SEASON_SUMMARY_SQL = TRAINING_STATUS_SQL + """
SELECT CASE season WHEN 1 THEN 'Spring' WHEN 2 THEN 'Summer' WHEN 3 THEN 'Fall' WHEN 4 THEN 'Winter' END AS season,
       CASE weather WHEN 1 THEN 'Sunny' WHEN 2 THEN 'Mist' WHEN 3 THEN 'Rain' WHEN 4 THEN 'Rain' END AS weather,
       CAST(count(*) AS BIGINT) AS n, avg("count") AS mean_count, avg(temp) AS mean_temp
FROM training_rows GROUP BY 1, 2
"""

CASUAL_SHARE_BY_HOUR_SQL = TRAINING_STATUS_SQL + """
SELECT CAST(hour(datetime) AS INT) AS hour, workingday, CAST(sum(casual) AS BIGINT) AS casual,
       CAST(sum(registered) AS BIGINT) AS registered,
       CASE WHEN sum(casual) + sum(registered) <> 0 THEN sum(casual) / (sum(casual) + sum(registered)) END AS share
FROM current_rows WHERE casual IS NOT NULL AND registered IS NOT NULL AND workingday IN (0, 1)
GROUP BY 1, 2
"""
