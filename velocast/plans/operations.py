"""Jobs for running a bike-share system: odd station-hours, gaps in the feed, bikes
running short, and sites that do better or worse than expected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.functions.columns import all_not_null, nan_to_null
from velocast.operators.features import basic_design
from velocast.operators.gram import cross_products
from velocast.operators.linear import determined, ols_from_gram
from velocast.operators.recipe import Recipe, derive, indicators, nominal
from velocast.operators.validation import CONTEXT_COLUMNS
from velocast.plans.common import TRAINING_STATUS_SQL, current_table, materialize, run_folder, scoring_table, training_table
from velocast.plans.forecasts import poisson_fit, predictor_guard
from velocast.plans.stations import HOUR_OF
from velocast.sources import tables
from velocast.sources.tables import dealt


def station_demand_anomalies(spark: SparkSession, data_dir: str, spreads: float = 3.0) -> DataFrame:
    """Readings far below or above what their station has at that hour, on working days or others.

    Far is ``spreads`` interquartile ranges (of at least one rental) outside the
    quartiles.  Invalid readings and zero counts take part: they may show an
    outage.  A group is one station's readings of one hour of the day, so it
    grows with the days covered and not with the number of stations.
    """
    rows = current_table(spark, data_dir).where(F.col("count").isNotNull() & F.col("workingday").isin(0, 1))
    group = Window.partitionBy("station_id", F.hour("datetime"), "workingday")
    quartiles = F.percentile("count", [0.25, 0.5, 0.75]).over(group)
    rows = rows.select(
        "reading_id", "station_id", "datetime", "workingday", "count", quartiles.alias("_q"), F.count(F.lit(1)).over(group).alias("n")
    )
    far = F.lit(spreads) * F.greatest(F.col("_q")[2] - F.col("_q")[0], F.lit(1.0))
    rows = rows.withColumns({"usual": F.col("_q")[1], "lower": F.col("_q")[0] - far, "upper": F.col("_q")[2] + far})
    direction = F.when(F.col("count") < F.col("lower"), "low").when(F.col("count") > F.col("upper"), "high")
    return rows.withColumn("direction", direction).where("direction is not null").select(
        "reading_id", "station_id", "datetime", "workingday", "count", "usual", "lower", "upper", "direction", "n"
    )


def usable_context() -> dict[str, Column]:
    """The weather and calendar columns, NULL where a value is missing or impossible."""
    within = {"season": (1, 4), "holiday": (0, 1), "workingday": (0, 1), "weather": (1, 4), "humidity": (0, 100)}
    out = {c: F.when(F.col(c).between(*within[c]), F.col(c)) if c in within else nan_to_null(c) for c in CONTEXT_COLUMNS}
    out["windspeed"] = F.when(out["windspeed"] >= 0, out["windspeed"])
    return out


def fill_context_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings, with missing or impossible context taken from the system's other stations in that hour.

    A system's stations share weather and calendar, so the most frequent usable
    value of the hour replaces a gap (the smallest of equally frequent ones);
    without any the value is NULL.  ``filled`` counts the replaced columns.
    """
    ids = ["reading_id", "station_id", "system_id", "datetime"]

    def readings(table: DataFrame, source: str) -> DataFrame:
        context = [value.alias(c) for c, value in usable_context().items()]
        return table.dropDuplicates(["reading_id"]).select(F.lit(source).alias("source"), *ids, F.expr(HOUR_OF).alias("_hour"), *context)

    rows = readings(tables.demand_train(spark, data_dir), "train").unionByName(readings(tables.demand_test(spark, data_dir), "test"))
    shared = rows.groupBy("system_id", "_hour").agg(*[F.mode(c, True).alias(f"_{c}") for c in CONTEXT_COLUMNS])
    filled = sum((F.col(c).isNull() & F.col(f"_{c}").isNotNull()).cast("int") for c in CONTEXT_COLUMNS)
    return rows.join(shared, ["system_id", "_hour"]).select(
        "source", *ids, *[F.coalesce(c, f"_{c}").alias(c) for c in CONTEXT_COLUMNS], filled.alias("filled")
    )


def latest_reports(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """``readings`` with ``bikes`` and ``reported_at`` of the station's latest report up to ``datetime``.

    Both tables meet in one sorted pass per station.  Reports at the same time
    are ordered by ``status_id``.
    """
    asked = readings.select("station_id", F.col("datetime").alias("_at"), F.struct(*readings.columns).alias("_reading"))
    told = reports.select(
        "station_id", F.col("reported_at").alias("_at"), "status_id", F.struct(F.col("bikes_available").alias("bikes"), "reported_at").alias("_report")
    )
    order = Window.partitionBy("station_id").orderBy("_at", F.col("_reading").isNotNull(), "status_id")
    latest = F.last("_report", True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    both = dealt(asked.unionByName(told, allowMissingColumns=True), "station_id").withColumn("_latest", latest)
    return both.where("_reading is not null").select("_reading.*", "_latest.bikes", "_latest.reported_at")


def forecast_bike_shortage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand of every reading against the bikes last reported at its station.

    The Poisson forecast knows no station, so it is multiplied by the station's
    level: its rentals so far over what the model gives for them.  Reports with
    no, negative or more bikes than the station's capacity are passed over.
    """
    known = training_table(spark, data_dir, drop_leaking=True).select("station_id", "datetime", *CONTEXT_COLUMNS, "count")
    known = materialize(spark, known, run_folder(spark, "forecast_bike_shortage", None), "known", cache=False)
    fit = poisson_fit(known)
    mean = F.exp(fit.predictor([c for _, c in basic_design()], guard=predictor_guard()))
    levels = known.groupBy("station_id").agg((F.sum("count") / F.sum(mean)).alias("_level"))
    scoring = scoring_table(spark, data_dir).select("reading_id", "station_id", "datetime", mean.alias("_mean"))
    demand = F.col("_mean") * F.coalesce("_level", F.lit(1.0))
    readings = scoring.join(levels, "station_id", "left").select("reading_id", "station_id", "datetime", demand.alias("demand"))

    docks = tables.stations(spark, data_dir).select("station_id", "capacity")
    reports = tables.station_status(spark, data_dir).where("bikes_available >= 0").join(docks, "station_id", "left")
    reports = reports.where("capacity is null or bikes_available <= capacity")
    short = F.col("demand") - F.col("bikes")
    return latest_reports(readings, reports).withColumn("shortage", F.when(short < 0, 0.0).otherwise(short))


def station_site_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's mean rentals against what its size, position, age and system lead one to expect.

    Least squares of the logarithm over stations, each weighing the same.
    Stations without readings get an expectation too.  It is NULL where a
    predictor is missing or the fitted stations say nothing about the site.
    """
    means = training_table(spark, data_dir, drop_leaking=True).groupBy("station_id").agg(F.avg("count").alias("mean_count"))
    sites = tables.stations(spark, data_dir).select("station_id", "system_id", "capacity", "latitude", "longitude", "opened_on")
    sites = sites.join(means, "station_id", "left").withColumn("system", F.col("system_id").cast("string"))
    numbers = {
        "capacity": F.col("capacity").cast("double"),
        "latitude": nan_to_null("latitude"),
        "longitude": nan_to_null("longitude"),
        "opened_on": F.datediff("opened_on", F.lit("2020-01-01").cast("date")).cast("double"),
    }
    recipe = Recipe("mean_count", ("station_id", "system_id"), (derive(**numbers), indicators(nominal())))
    sites = sites.cache()
    complete = sites.where(all_not_null(["mean_count", "system", *numbers.values()]))
    blank = F.lit(None).cast("double")
    if complete.isEmpty():
        return sites.select("station_id", "system_id", "mean_count", blank.alias("expected"), blank.alias("ratio"))
    fitted = recipe.fit(complete)
    columns = [F.col(c) for c in fitted.predictors]
    sums = cross_products(fitted.transform(complete), list(zip(fitted.predictors, columns)), F.ln("mean_count"))[()]
    fit = ols_from_gram(sums, fitted.predictors, with_inference=False)
    expected = F.when(determined(sums, fit, columns), F.exp(fit.predictor(columns)))
    return fitted.transform(sites).select(
        "station_id", "system_id", "mean_count", expected.alias("expected"), (F.col("mean_count") / expected).alias("ratio")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

STATION_DEMAND_ANOMALIES_SQL = TRAINING_STATUS_SQL + """
, rows_used AS (
  SELECT *, hour(datetime) AS h FROM status WHERE status <> 'superseded' AND "count" IS NOT NULL AND workingday IN (0, 1)
), levels AS (
  SELECT station_id, h, workingday, count(*) AS n, quantile_cont("count"::DOUBLE, 0.25) AS q1,
         quantile_cont("count"::DOUBLE, 0.5) AS usual, quantile_cont("count"::DOUBLE, 0.75) AS q3
  FROM rows_used GROUP BY ALL
), bounds AS (
  SELECT *, q1 - 3 * greatest(q3 - q1, 1) AS lower, q3 + 3 * greatest(q3 - q1, 1) AS upper FROM levels
)
SELECT reading_id, station_id, datetime, workingday, "count", usual, lower, upper,
       CASE WHEN "count" < lower THEN 'low' ELSE 'high' END AS direction, n
FROM rows_used JOIN bounds USING (station_id, h, workingday)
WHERE "count" < lower OR "count" > upper
"""

_USABLE = {
    "season": "season BETWEEN 1 AND 4",
    "holiday": "holiday IN (0, 1)",
    "workingday": "workingday IN (0, 1)",
    "weather": "weather BETWEEN 1 AND 4",
    "temp": "NOT isnan(temp)",
    "atemp": "NOT isnan(atemp)",
    "humidity": "humidity BETWEEN 0 AND 100",
    "windspeed": "windspeed >= 0 AND NOT isnan(windspeed)",
}
_USABLE_SQL = ", ".join(f"CASE WHEN {rule} THEN {c} END AS {c}" for c, rule in _USABLE.items())
_FREQUENT_SQL = ", ".join(
    f"""(SELECT {c} FROM readings o WHERE o.system_id = h.system_id AND o.hour = h.hour AND {c} IS NOT NULL
        GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}"""
    for c in _USABLE
)
FILL_CONTEXT_GAPS_SQL = f"""
WITH readings AS (
  SELECT DISTINCT ON (source, reading_id) source, reading_id, station_id, system_id, datetime,
         date_trunc('hour', datetime) AS hour, {_USABLE_SQL}
  FROM (SELECT 'train' AS source, * FROM demand_train UNION ALL BY NAME SELECT 'test' AS source, * FROM demand_test)
), shared AS (
  SELECT system_id, hour, {_FREQUENT_SQL} FROM (SELECT DISTINCT system_id, hour FROM readings) h
)
SELECT source, reading_id, station_id, r.system_id, datetime,
       {", ".join(f"coalesce(r.{c}, s.{c}) AS {c}" for c in _USABLE)},
       {" + ".join(f"(r.{c} IS NULL AND s.{c} IS NOT NULL)::INT" for c in _USABLE)} AS filled
FROM readings r JOIN shared s ON r.system_id = s.system_id AND r.hour = s.hour
"""
