"""Elastic-net grid search that can stop at any point and resume.

The work of the cross-validated grid is split into units of one
configuration and one fold.  The per-fold cross-product sums are one pass;
held-out metrics are computed a chunk of units at a time in one scoring pass
each, written as one folder, and every unit of the chunk is then committed on
its own (see ``operators.keyed_store``).  A restart skips committed units, so
no finished unit is lost or counted twice, and the final metrics table is
written once every unit exists.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators.features import ENCODED_PREDICTORS
from velocast.operators.keyed_store import BATCH, KeyedStore
from velocast.operators.linear import elastic_net_grid, elastic_net_paths, raw_scale, standardize
from velocast.operators.tuning import partial_metrics, score_linear_candidates, summarize_folds
from velocast.plans.common import materialize, run_folder
from velocast.plans.penalized import ENET_LEVELS, P, encoded_design, grams_by, grid_frame, training_grams

UNITS_PER_PASS = 500


def unit_id(fold: int, config: int) -> str:
    return f"f{fold:03d}c{config:04d}"


def unit_store(spark: SparkSession, folder: str) -> KeyedStore:
    return KeyedStore(spark, os.path.join(folder, "units"), lambda rows: rows.drop(BATCH, "_seq"))


def run_grid_units(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    v: int = 20,
    levels: int = ENET_LEVELS,
    units_per_pass: int = UNITS_PER_PASS,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Finish the pending units of the grid under ``folder``.

    Returns the final metrics table, or None when ``stop_after`` units were
    committed before the grid was complete (as if the run had been stopped).
    """
    grid = elastic_net_grid(levels)
    store = unit_store(spark, folder)
    done = set(store.committed())
    pending = [(f, c) for f in range(v) for c in range(len(grid)) if unit_id(f, c) not in done]
    final_path = os.path.join(folder, "final")
    if pending:
        design = materialize(spark, encoded_design(spark, data_dir, v), folder, "design", cache=False)
        trains = training_grams(grams_by(design, ["fold"]))
        folds = sorted({f for f, _ in pending if (f,) in trains and trains[(f,)].rows >= 2})
        pen = np.array([g[0] for g in grid])
        mix = np.array([g[1] for g in grid])
        probs = [standardize(trains[(f,)], P) for f in folds]
        raw = {f: raw_scale(prob, b) for f, prob, b in zip(folds, probs, elastic_net_paths(probs, pen, mix))}
        committed = 0
        for start in range(0, len(pending), units_per_pass):
            chunk = [(f, c) for f, c in pending[start : start + units_per_pass] if f in raw]
            coefs = {}
            for f in sorted({f for f, _ in chunk}):
                ids = np.array([c for g, c in chunk if g == f], dtype=np.int32)
                a0, beta = raw[f]
                coefs[(f,)] = (a0[ids], beta[ids], ids)
            metrics = partial_metrics(
                score_linear_candidates(spark, design, ["fold"], list(ENCODED_PREDICTORS), "log_count", coefs)
            )
            rows = metrics.select(
                F.col("key").cast("int").alias("fold"), "config", "metric", "estimate"
            ).withColumn(BATCH, F.format_string("f%03dc%04d", "fold", "config"))
            # a few rows per unit, bounded by the grid size and not by the data: one task writes them,
            # after a shuffle, so that the aggregate before it keeps its tasks
            rows = rows.repartition(1)
            left = None if stop_after is None else stop_after - committed
            committed += store.write_batches(rows, [unit_id(f, c) for f, c in chunk], left)
            if stop_after is not None and committed >= stop_after:
                return None
    units = store.read()
    summary = summarize_folds(units, ["config"]).join(F.broadcast(grid_frame(spark, grid)), "config")
    summary.select("penalty", "mixture", "metric", "mean", "n", "std_err").write.mode("overwrite").parquet(final_path)
    return spark.read.parquet(final_path)


def resume_tuning_after_stop(spark: SparkSession, data_dir: str, out_dir: str | None = None, stop_after: int = 700) -> DataFrame:
    """The 20-fold elastic-net grid, stopped after ``stop_after`` units and resumed to the end."""
    folder = run_folder(spark, "resume_tuning_after_stop", out_dir)
    first = run_grid_units(spark, data_dir, folder, stop_after=stop_after)
    return first if first is not None else run_grid_units(spark, data_dir, folder)
