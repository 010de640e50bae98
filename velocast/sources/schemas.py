"""Declared schemas of the demand tables.

Every reader passes these schemas instead of inferring types, and checks
stored files against them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_READING_CONTEXT = [
    T.StructField("reading_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("system_id", T.LongType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("holiday", T.IntegerType()),
    T.StructField("workingday", T.IntegerType()),
    T.StructField("weather", T.IntegerType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("atemp", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("windspeed", T.DoubleType()),
]

DEMAND_TRAIN = T.StructType(
    _READING_CONTEXT
    + [
        T.StructField("casual", T.IntegerType()),
        T.StructField("registered", T.IntegerType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

DEMAND_TEST = T.StructType(_READING_CONTEXT + [T.StructField("loaded_at", T.TimestampNTZType())])

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("system_id", T.LongType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
    ]
)

SYSTEMS = T.StructType(
    [
        T.StructField("system_id", T.LongType()),
        T.StructField("system_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("launched_on", T.DateType()),
    ]
)

STATION_STATUS = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("reported_at", T.TimestampNTZType()),
        T.StructField("bikes_available", T.IntegerType()),
        T.StructField("docks_available", T.IntegerType()),
    ]
)

TABLES = {
    "demand_train": DEMAND_TRAIN,
    "demand_test": DEMAND_TEST,
    "stations": STATIONS,
    "systems": SYSTEMS,
    "station_status": STATION_STATUS,
}

PREDICTIONS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("count", T.DoubleType()),
    ]
)
