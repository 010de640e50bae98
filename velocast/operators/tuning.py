"""Cross-validation: folds, grids, multi-candidate scoring and metric summaries.

Folds come from a hash of the reading id, so they are fixed by the data and
never by partitioning.  Linear candidates are scored in one pass: each task
multiplies an Arrow batch of held-out rows by the coefficient matrix of its
fold (all configurations at once) and emits only per-(fold, configuration)
partial sums, which one small aggregate combines.  The coefficient tensor is
broadcast; its size is folds x configurations x predictors and does not grow
with the data.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.columns import fold_of

FOLD_SEED = 42
METRICS = ["rmse", "mae", "rsq"]

PARTIAL_SCHEMA = (
    "key string, config int, n bigint, sum_abs double, sum_sq double, sum_y double, sum_yy double, "
    "sum_p double, sum_pp double, sum_yp double, min_y double, max_y double, min_p double, max_p double"
)


def with_folds(df: DataFrame, v: int, id_col: str = "reading_id", name: str = "fold", seed: int = FOLD_SEED) -> DataFrame:
    return df.withColumn(name, fold_of(id_col, v, seed))


def fold_assignments(df: DataFrame, vs: Sequence[int] = (2, 5, 20), id_col: str = "reading_id", seed: int = FOLD_SEED) -> DataFrame:
    """One row per row id and fold count ``v`` with its fold."""
    return df.select(id_col, F.explode(F.array(*[F.lit(int(v)) for v in vs])).alias("v")).select(
        id_col, F.col("v").cast("int").alias("v"), (
            F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string"))), 1, 8), 16, 10).cast("bigint")
            % F.col("v")
        ).cast("int").alias("fold")
    )


def regular_grid(axes: dict[str, Sequence]) -> list[dict]:
    """Cartesian product of axis values, the first axis varying fastest."""
    names = list(axes)
    out = []
    for combo in itertools.product(*[axes[n] for n in reversed(names)]):
        out.append(dict(zip(reversed(names), combo)))
    return [dict((n, c[n]) for n in names) for c in out]


@dataclass(frozen=True)
class Range:
    """Values a parameter can take: evenly spaced, as powers of ten (``scale="log10"``) or as whole numbers (``"whole"``).

    Without ``high`` the upper end comes from the data, such as the number of predictors.
    """

    low: float
    high: float | None
    scale: str = "linear"

    def up_to(self, high: float) -> "Range":
        return self if self.high is not None else replace(self, high=high)

    def values(self, levels: int) -> list:
        """``levels`` values from end to end; whole numbers are rounded down and given once."""
        if self.high is None:
            raise ValueError("the upper end is not known yet; give it with up_to()")
        steps = [self.low + (self.high - self.low) * i / max(levels - 1, 1) for i in range(levels)]
        if self.scale == "whole":
            return list(dict.fromkeys(int(x) for x in steps))
        return [10.0**x for x in steps] if self.scale == "log10" else steps


def spaced_grid(ranges: Mapping[str, Range], levels: int) -> list[dict]:
    """Every combination of ``levels`` values of each range."""
    return regular_grid({name: r.values(levels) for name, r in ranges.items()})


def key_text(values: Sequence) -> str:
    return "|".join(str(v) for v in values)


def score_linear_candidates(
    spark: SparkSession,
    df: DataFrame,
    key_cols: list[str],
    x_cols: list[str],
    y_col: str,
    coefficients: dict[tuple, tuple],
) -> DataFrame:
    """Partial metric sums of every linear candidate on the rows of its key.

    ``coefficients[key] = (intercepts (K,), slopes (K, p)[, config ids (K,)])`` on
    the raw scale of ``x_cols``; config ids default to ``0..K-1``.  Rows whose key has no coefficients are skipped.  Returns one
    row per key and configuration with ``n`` and the sums needed for RMSE,
    MAE and squared correlation.
    """
    table = {}
    for k, entry in coefficients.items():
        a, b = np.asarray(entry[0], dtype=float), np.asarray(entry[1], dtype=float)
        ids = np.asarray(entry[2], dtype=np.int32) if len(entry) > 2 else np.arange(len(a), dtype=np.int32)
        table[key_text(k)] = (a, b, ids)
    shared = spark.sparkContext.broadcast(table)
    cols = key_cols + x_cols + [y_col]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coefs = shared.value
        acc: dict[str, list[np.ndarray]] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for values, part in pdf.groupby(key_cols, sort=False):
                key = key_text(values)
                if key not in coefs:
                    continue
                a, b, _ = coefs[key]
                x = part[x_cols].to_numpy(dtype=float)
                y = part[y_col].to_numpy(dtype=float)
                p = x @ b.T + a[None, :]
                r = y[:, None] - p
                stats = [
                    np.full(len(a), len(y), dtype=float),
                    np.abs(r).sum(0),
                    (r * r).sum(0),
                    np.full(len(a), y.sum()),
                    np.full(len(a), (y * y).sum()),
                    p.sum(0),
                    (p * p).sum(0),
                    (y[:, None] * p).sum(0),
                    np.full(len(a), y.min()),
                    np.full(len(a), y.max()),
                    p.min(0),
                    p.max(0),
                ]
                if key in acc:
                    old = acc[key]
                    merged = [old[i] + stats[i] for i in range(8)]
                    merged += [np.minimum(old[8], stats[8]), np.maximum(old[9], stats[9])]
                    merged += [np.minimum(old[10], stats[10]), np.maximum(old[11], stats[11])]
                    acc[key] = merged
                else:
                    acc[key] = stats
        for key, st in acc.items():
            k = len(st[0])
            yield pd.DataFrame(
                {
                    "key": [key] * k,
                    "config": coefs[key][2],
                    "n": st[0].astype(np.int64),
                    "sum_abs": st[1],
                    "sum_sq": st[2],
                    "sum_y": st[3],
                    "sum_yy": st[4],
                    "sum_p": st[5],
                    "sum_pp": st[6],
                    "sum_yp": st[7],
                    "min_y": st[8],
                    "max_y": st[9],
                    "min_p": st[10],
                    "max_p": st[11],
                }
            )

    complete = F.lit(True)
    for c in x_cols + [y_col]:
        complete = complete & F.col(c).isNotNull()
    partial = df.where(complete).select(*cols).mapInPandas(run, PARTIAL_SCHEMA)
    return combine_partials(partial)


def _accumulate(acc: dict, key: str, y: np.ndarray, p: np.ndarray, n: np.ndarray) -> None:
    """Add the partial metric sums of predictions ``p`` (rows x K) against ``y``; a row counts ``n`` times."""
    r = y[:, None] - p
    k = p.shape[1]
    stats = [
        np.full(k, n.sum()), n @ np.abs(r), n @ (r * r), np.full(k, n @ y),
        np.full(k, n @ (y * y)), n @ p, n @ (p * p), (n * y) @ p,
        np.full(k, y.min()), np.full(k, y.max()), p.min(0), p.max(0),
    ]
    if key in acc:
        old = acc[key]
        merged = [old[i] + stats[i] for i in range(8)]
        merged += [np.minimum(old[8], stats[8]), np.maximum(old[9], stats[9])]
        merged += [np.minimum(old[10], stats[10]), np.maximum(old[11], stats[11])]
        acc[key] = merged
    else:
        acc[key] = stats


def _emit(acc: dict, ids_of) -> Iterator[pd.DataFrame]:
    names = ["n", "sum_abs", "sum_sq", "sum_y", "sum_yy", "sum_p", "sum_pp", "sum_yp", "min_y", "max_y", "min_p", "max_p"]
    for key, st in acc.items():
        k = len(st[0])
        frame = {"key": [key] * k, "config": ids_of(key)}
        for name, v in zip(names, st):
            frame[name] = v.astype(np.int64) if name == "n" else v
        yield pd.DataFrame(frame)


def score_models(
    rows: DataFrame, fold: str, x_cols: list[str], y_col: str, models: Mapping[str, Mapping[int, object]], scales: Mapping[str, tuple[bool, float | None]],
    count: Column | None = None,
) -> DataFrame:
    """Metric sums by ``workflow``, ``config`` and ``fold``, for models of any kind in one pass.

    ``models[workflow][fold]`` has a ``values`` method that predicts a batch under all
    its configurations.  ``scales`` says whether to take the exponential of outcome and
    prediction, and the predictions' floor.  A row counts ``count`` times.
    """
    shared = rows.sparkSession.sparkContext.broadcast({name: dict(found) for name, found in models.items()})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        configs: dict[str, int] = {}
        for pdf in batches:
            for k, part in pdf.groupby(fold, sort=False):
                x, own, n = part[x_cols].to_numpy(dtype=float), part[y_col].to_numpy(dtype=float), part["_times"].to_numpy(dtype=float)
                for name, found in shared.value.items():
                    y, p = own, found[k].values(x)
                    exponential, least = scales[name]
                    if exponential:
                        y, p = np.exp(y), np.exp(p)
                    if least is not None:
                        p = np.maximum(p, least)
                    key = key_text((int(k), name))
                    configs[key] = p.shape[1]
                    _accumulate(acc, key, y, p, n)
        yield from _emit(acc, lambda key: np.arange(configs[key], dtype=np.int32))

    times = F.lit(1.0) if count is None else count
    sums = combine_partials(rows.select(fold, y_col, times.alias("_times"), *x_cols).mapInPandas(run, PARTIAL_SCHEMA))
    parts = F.split("key", r"\|", 2)
    return sums.withColumns({"fold": parts[0].cast("int"), "workflow": parts[1]}).drop("key")


def fold_metrics(sums: DataFrame) -> DataFrame:
    """RMSE, MAE and R-squared of each ``workflow``, ``config`` and ``fold``."""
    metrics = partial_metrics(sums.withColumn("key", F.struct("workflow", "fold")))
    return metrics.select("key.workflow", "config", "key.fold", "metric", "estimate")


def combine_partials(partial: DataFrame) -> DataFrame:
    return partial.groupBy("key", "config").agg(
        F.sum("n").alias("n"),
        *[F.sum(c).alias(c) for c in ["sum_abs", "sum_sq", "sum_y", "sum_yy", "sum_p", "sum_pp", "sum_yp"]],
        F.min("min_y").alias("min_y"),
        F.max("max_y").alias("max_y"),
        F.min("min_p").alias("min_p"),
        F.max("max_p").alias("max_p"),
    )


def partial_metrics(sums: DataFrame) -> DataFrame:
    """RMSE, MAE and squared Pearson correlation per key and configuration (long form)."""
    n = F.col("n").cast("double")
    cov = F.col("sum_yp") - F.col("sum_y") * F.col("sum_p") / n
    var_y = F.col("sum_yy") - F.col("sum_y") * F.col("sum_y") / n
    var_p = F.col("sum_pp") - F.col("sum_p") * F.col("sum_p") / n
    constant = (F.col("min_y") == F.col("max_y")) | (F.col("min_p") == F.col("max_p"))
    r = cov / F.sqrt(F.greatest(var_y, F.lit(0.0)) * F.greatest(var_p, F.lit(0.0)))
    rsq = F.when(~constant & (var_y > 0) & (var_p > 0), F.least(r * r, F.lit(1.0)))
    wide = sums.select(
        "key",
        "config",
        F.sqrt(F.col("sum_sq") / n).alias("rmse"),
        (F.col("sum_abs") / n).alias("mae"),
        rsq.alias("rsq"),
    )
    return wide.unpivot(["key", "config"], METRICS, "metric", "estimate")


def prediction_metrics(df: DataFrame, group_cols: list[str], y_col: str, p_col: str) -> DataFrame:
    """RMSE, MAE and squared correlation of one prediction column per group (long form)."""
    y, p = F.col(y_col), F.col(p_col)
    stats = df.where(y.isNotNull() & p.isNotNull()).groupBy(*group_cols).agg(
        F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.try_divide(F.covar_samp(y, p), F.stddev_samp(y) * F.stddev_samp(p)).alias("_r"),
        (F.min(y) == F.max(y)).alias("_cy"),
        (F.min(p) == F.max(p)).alias("_cp"),
    )
    stats = stats.select(
        *group_cols, "rmse", "mae",
        F.when(~F.col("_cy") & ~F.col("_cp"), F.least(F.col("_r") * F.col("_r"), F.lit(1.0))).alias("rsq"),
    )
    return stats.unpivot(group_cols, METRICS, "metric", "estimate")


def summarize_folds(fold_metrics: DataFrame, group_cols: list[str]) -> DataFrame:
    """Mean over folds, number of folds and standard error, NULL fold values left out."""
    est = F.col("estimate")
    return (
        fold_metrics.groupBy(*group_cols, "metric")
        .agg(
            F.avg(est).alias("mean"),
            F.count(est).alias("n"),
            (F.stddev_samp(est) / F.sqrt(F.count(est))).alias("std_err"),
        )
    )


def select_best(summary: DataFrame, order: list[str], metric: str = "rmse") -> DataFrame:
    """The configuration with the lowest mean of ``metric``; ties by ``order`` ascending."""
    return (
        summary.where(F.col("metric") == metric)
        .orderBy(F.asc_nulls_last("mean"), *[F.asc(c) for c in order])
        .limit(1)
    )
