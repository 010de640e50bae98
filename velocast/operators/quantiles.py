"""Exact quantiles of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """One row per group of ``keys`` with a column for each named quantile of ``value``.

    Quantile p lies at position 1 + (n - 1)p of the n sorted values, interpolated
    linearly; NULL values are left out.  Equal values are counted first.  Running
    counts then come from buckets one unit wide, so that a large group is sorted
    by many tasks.
    """
    distinct = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    distinct = distinct.withColumn("_bucket", F.floor("_value"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = distinct.groupBy(*keys, "_bucket").agg(F.sum("_rows").alias("_size"))
    buckets = buckets.select(
        *keys, "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"), F.sum("_size").over(group).alias("_n")
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = distinct.join(buckets, [*keys, "_bucket"]).withColumn("_rank", F.col("_before") + F.sum("_rows").over(within))

    ends = []
    for name, p in quantiles.items():
        place = (F.col("_n") - 1) * F.lit(p)
        ends.append(F.min(F.when(F.col("_rank") >= F.floor(place) + 1, F.col("_value"))).alias(f"_low_{name}"))
        ends.append(F.min(F.when(F.col("_rank") >= F.ceil(place) + 1, F.col("_value"))).alias(f"_high_{name}"))
    found = ranked.groupBy(*keys, "_n").agg(*ends)
    part = {name: (F.col("_n") - 1) * F.lit(p) - F.floor((F.col("_n") - 1) * F.lit(p)) for name, p in quantiles.items()}
    return found.select(
        *keys, *[(F.col(f"_low_{q}") + part[q] * (F.col(f"_high_{q}") - F.col(f"_low_{q}"))).alias(q) for q in quantiles]
    )
