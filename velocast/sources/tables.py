"""Parquet tables read with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from velocast.sources.schemas import TABLES


PARTITION_BYTES = 16 * 2**20


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, declared: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, reject it if it differs from the declared
    schema, and return the declared columns in declared order."""
    declared = declared or TABLES[name]
    df = spark.read.parquet(table_path(data_dir, name))
    check_schema(df.schema, declared, name)
    return df.select(*[f.name for f in declared.fields])


def demand_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demand_train")


def demand_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demand_test")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def systems(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "systems")


def station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_status")


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads."""
    spark = df.sparkSession
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)) for f in df.inputFiles()]
    return sum(p.getFileSystem(conf).getFileStatus(p).getLen() for p in paths)


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one partition, which holds about ``PARTITION_BYTES`` of the stored input at most.

    The session's number of shuffle partitions is fixed, so theirs would grow with the table.
    """
    parts = -(-stored_bytes(df) // PARTITION_BYTES)
    if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(parts, *keys)
    return df.repartition(*keys)
