"""Profiling aggregates: the tables behind an exploratory data report.

Each profile is a fixed number of aggregate passes whatever the data size:
bounds (min/max) first, then one grouped count over bin or level keys.
``table_profile`` describes any table from its column types.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, DecimalType, FractionalType, NumericType, StringType, StructType

from velocast.operators.gram import cross_products

BINS = 30


def column_bounds(df: DataFrame, columns: list[str]) -> dict[str, tuple]:
    """(min, max) of each column over its non-NULL values, from one aggregate."""
    exprs = []
    for i, c in enumerate(columns):
        exprs += [F.expr(f"min(`{c}`) AS _lo{i}"), F.expr(f"max(`{c}`) AS _hi{i}")]
    row = df.agg(*exprs).first()
    return {c: (row[f"_lo{i}"], row[f"_hi{i}"]) for i, c in enumerate(columns)}


def bin_of(value: F.Column, lo: float, hi: float, bins: int = BINS) -> F.Column:
    """Equal-width bin 1..bins of ``value`` on [lo, hi]; the maximum falls in the last bin."""
    if lo == hi:
        return F.lit(1)
    raw = F.floor(F.lit(float(bins)) * (value - F.lit(float(lo))) / F.lit(float(hi) - float(lo))) + 1
    return F.least(raw, F.lit(bins)).cast("int")


def bin_edges(b: F.Column, lo: float, hi: float, bins: int = BINS) -> tuple[F.Column, F.Column]:
    if lo == hi:
        return F.lit(float(lo)), F.lit(float(hi))
    width = (float(hi) - float(lo)) / bins
    return F.lit(float(lo)) + (b - 1) * F.lit(width), F.lit(float(lo)) + b * F.lit(width)


def histograms(df: DataFrame, columns: list[str], bins: int = BINS) -> DataFrame:
    """``column, bin, lo, hi, n`` for every non-empty equal-width bin of each column."""
    bounds = column_bounds(df, columns)
    parts = []
    for c in columns:
        lo, hi = bounds[c]
        if lo is None:
            continue
        b = bin_of(F.col(c).cast("double"), lo, hi, bins)
        parts.append(F.struct(F.lit(c).alias("column"), F.when(F.col(c).isNotNull(), b).alias("bin")))
    if not parts:
        return df.sparkSession.createDataFrame([], "column string, bin int, lo double, hi double, n bigint")
    long = df.select(F.explode(F.array(*parts)).alias("p")).select("p.column", "p.bin").where(F.col("bin").isNotNull())
    counts = long.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n"))
    lo_expr = F.lit(None).cast("double")
    hi_expr = F.lit(None).cast("double")
    for c in columns:
        lo, hi = bounds[c]
        if lo is None:
            continue
        e_lo, e_hi = bin_edges(F.col("bin"), lo, hi, bins)
        lo_expr = F.when(F.col("column") == c, e_lo).otherwise(lo_expr)
        hi_expr = F.when(F.col("column") == c, e_hi).otherwise(hi_expr)
    return counts.select("column", "bin", lo_expr.alias("lo"), hi_expr.alias("hi"), "n")


def density_2d(df: DataFrame, pairs: dict[str, tuple[str, str]], bins: int = BINS) -> DataFrame:
    """Binned 2-D counts ``pair, xbin, ybin, lo, hi, ylo, yhi, n`` for each named (x, y) pair."""
    out = None
    for name, (x, y) in pairs.items():
        rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        b = column_bounds(rows, ["x", "y"])
        (xlo, xhi), (ylo, yhi) = b["x"], b["y"]
        if xlo is None:
            continue
        cells = rows.select(bin_of(F.col("x"), xlo, xhi, bins).alias("xbin"), bin_of(F.col("y"), ylo, yhi, bins).alias("ybin"))
        counts = cells.groupBy("xbin", "ybin").agg(F.count(F.lit(1)).alias("n"))
        lo, hi = bin_edges(F.col("xbin"), xlo, xhi, bins)
        yl, yh = bin_edges(F.col("ybin"), ylo, yhi, bins)
        part = counts.select(F.lit(name).alias("pair"), "xbin", "ybin", lo.alias("lo"), hi.alias("hi"), yl.alias("ylo"), yh.alias("yhi"), "n")
        out = part if out is None else out.unionByName(part)
    return out


def level_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column, level, n``: rows per raw code (as text, NULL for missing) of each column."""
    parts = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in columns]
    long = df.select(F.explode(F.array(*parts)).alias("p")).select("p.column", "p.level")
    return long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("n"))


def correlations(df: DataFrame, variables: dict[str, F.Column]) -> DataFrame:
    """Pearson correlation of every ordered pair of variables (diagonal included).

    Rows that lack a variable are left out.  One pass of matrix products; ``r`` is
    NULL when either variable is constant.
    """
    names = list(variables)
    rows = []
    if names:
        *terms, last = variables.items()
        sums = cross_products(df, terms, last[1].cast("double")).get(())
        known = np.zeros(len(names), bool)
        if sums is not None:
            c = sums.centered
            known = np.diag(c) > sums.noise
            size = np.sqrt(np.where(known, np.diag(c), 1.0))
            r = np.clip(c / np.outer(size, size), -1.0, 1.0)
            np.fill_diagonal(r, 1.0)
        rows = [(x, y, float(r[i, j]) if known[i] and known[j] else None) for i, x in enumerate(names) for j, y in enumerate(names)]
    return df.sparkSession.createDataFrame(rows, "column_x string, column_y string, r double")


@dataclass(frozen=True)
class Kinds:
    """Columns of a table by how they can be described."""

    discrete: list[str]
    continuous: list[str]
    times: list[str]

    @property
    def all(self) -> list[str]:
        return self.discrete + self.continuous + self.times


def column_kinds(schema: StructType, codes: Collection[str] = (), ids: str = "_id") -> Kinds:
    """Text and ``codes`` are discrete, dates and times are times, other plain values continuous.

    Leaves out columns whose name ends in ``ids``, and nested ones.
    """
    kinds = Kinds([], [], [])
    for f in schema.fields:
        if f.name.endswith(ids):
            continue
        if f.name in codes or isinstance(f.dataType, StringType):
            kinds.discrete.append(f.name)
        elif isinstance(f.dataType, DatetimeType):
            kinds.times.append(f.name)
        elif isinstance(f.dataType, (NumericType, BooleanType)):
            kinds.continuous.append(f.name)
    return kinds


def few_levels(df: DataFrame, columns: list[str], most: int) -> dict[str, list]:
    """The distinct values, in order, of each column that has between one and ``most`` of them.

    A task stops listing a column once it has seen more, so little leaves the tasks
    however many values a column has.
    """
    if not columns:
        return {}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, set] = {c: set() for c in columns}
        for pdf in batches:
            for c, values in seen.items():
                if len(values) <= most:
                    values.update(pdf[c].dropna().unique()[: most + 1])
        yield pd.DataFrame([(c, v) for c, values in seen.items() for v in sorted(values)[: most + 1]], columns=["column", "level"]).astype(str)

    levels = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).mapInPandas(run, "column string, level string").distinct()
    place = F.row_number().over(Window.partitionBy("column").orderBy("level"))
    found: dict[str, list] = {}
    for column, level in levels.withColumn("place", place).filter(F.col("place") <= most + 1).select("column", "level").collect():
        found.setdefault(column, []).append(level)
    return {c: sorted(found[c]) for c in columns if c in found and len(found[c]) <= most}


def overview(df: DataFrame, kinds: Kinds) -> DataFrame:
    """``metric, value``: rows, columns of each kind, empty columns, complete rows and missing cells."""
    columns = kinds.all
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull()
    n, whole, *present = df.agg(F.count(F.lit(1)), F.count_if(complete), *[F.count(c) for c in columns]).first()
    metrics = {
        "rows": n,
        "columns": len(columns),
        "discrete_columns": len(kinds.discrete),
        "continuous_columns": len(kinds.continuous) + len(kinds.times),
        "all_missing_columns": present.count(0),
        "complete_rows": whole,
        "missing_cells": n * len(columns) - sum(present),
        "total_cells": n * len(columns),
    }
    return df.sparkSession.createDataFrame(list(metrics.items()), "metric string, value bigint")


MOST_BARS, MOST_CORRELATED = 50, 20


def table_profile(df: DataFrame, codes: Collection[str] = ()) -> DataFrame:
    """Describe any table: ``panel, x, y, bin, lo, hi, value``.

    Panels are ``overview`` (x is the metric), ``histogram`` of continuous columns,
    ``bar`` (rows per level) of discrete columns with at most ``MOST_BARS`` levels, and
    ``correlation`` of continuous columns and of each level of discrete columns with
    at most ``MOST_CORRELATED``, over the rows that have them all.  NaN counts as NULL;
    dates, times and empty columns are in the overview only.
    """
    df = df.withColumns({f.name: F.when(~F.isnan(f.name), F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, FractionalType) and not isinstance(f.dataType, DecimalType)})
    kinds = column_kinds(df.schema, codes)
    levels = few_levels(df, kinds.discrete, MOST_BARS)
    bounds = column_bounds(df, kinds.continuous) if kinds.continuous else {}
    numbers = [c for c in kinds.continuous if bounds[c][0] is not None]
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")

    def panel(rows: DataFrame, name: str, x: str, value: str, y: F.Column = text, bin: F.Column | None = None, lo: F.Column = number, hi: F.Column = number) -> DataFrame:
        return rows.select(F.lit(name).alias("panel"), F.col(x).alias("x"), y.alias("y"), (F.lit(None).cast("int") if bin is None else bin).alias("bin"), lo.alias("lo"), hi.alias("hi"), F.col(value).cast("double").alias("value"))

    out = panel(overview(df, kinds), "overview", "metric", "value")
    if numbers:
        out = out.unionByName(panel(histograms(df, numbers), "histogram", "column", "n", bin=F.col("bin"), lo=F.col("lo"), hi=F.col("hi")))
    if levels:
        out = out.unionByName(panel(level_counts(df, list(levels)), "bar", "column", "n", y=F.col("level")))
    few = [c for c, own in levels.items() if len(own) <= MOST_CORRELATED]
    whole = df.dropna(subset=numbers + few) if numbers + few else df.limit(0)
    variables = {c: F.col(c) for c in numbers} | {f"{c}_{x}": (F.col(c).cast("string") == x).cast("double") for c, own in few_levels(whole, few, MOST_CORRELATED).items() for x in own}
    return out.unionByName(panel(correlations(whole, variables), "correlation", "column_x", "r", y=F.col("column_y")))
