"""Distributed cross-product aggregates.

Linear models with a handful of predictors are fitted from the sums
``n, sum(x), sum(x x')`` of the design ``[x_1..x_p, y]``.  Those sums are one
Spark aggregate (partial aggregation on every executor, a tiny final merge),
optionally grouped by a key such as the fold or the system; only the
``(p+1) x (p+1)`` matrices reach the driver, never rows.  Each task forms its
partial matrices with NumPy over Arrow batches (one matrix product per
batch instead of ``p^2/2`` separate sum expressions per row).  Per-fold sums give
every fold's training statistics as *total minus fold*.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Spread below this share of a column's level, or below this share of its sum of
# squares, is rounding noise of a constant column.
LEVEL_NOISE = 1e-13
SQUARE_NOISE = 1e-11


@dataclass
class Gram:
    """Weighted sums of a design ``[x_1..x_p, y]``: total weight, and first and second moments about ``shift``.

    The shift is close to the columns' means, so that columns with narrow values
    far from zero keep their digits.  Sums can be added only if they share it.
    """

    n: float
    rows: int
    s: np.ndarray
    m: np.ndarray
    shift: np.ndarray

    def __sub__(self, other: "Gram") -> "Gram":
        return Gram(self.n - other.n, self.rows - other.rows, self.s - other.s, self.m - other.m, self.shift)

    def __add__(self, other: "Gram") -> "Gram":
        return Gram(self.n + other.n, self.rows + other.rows, self.s + other.s, self.m + other.m, self.shift)

    @property
    def mean(self) -> np.ndarray:
        return self.shift + self.s / self.n

    @property
    def centered(self) -> np.ndarray:
        return self.m - np.outer(self.s, self.s) / self.n

    @property
    def noise(self) -> np.ndarray:
        """What centring can leave of each column's sum of squares if the column is constant."""
        return SQUARE_NOISE * np.diag(self.m) + self.n * (LEVEL_NOISE * self.mean) ** 2

    def columns(self, chosen: list[int]) -> "Gram":
        return Gram(self.n, self.rows, self.s[chosen], self.m[np.ix_(chosen, chosen)], self.shift[chosen])


def _design(terms: list[tuple[str, Column]], label: Column) -> list[Column]:
    return [c for _, c in terms] + [label]


def cross_products(
    df: DataFrame,
    terms: list[tuple[str, Column]],
    label: Column,
    weight: Column | None = None,
    by: list[str] | None = None,
    shift: np.ndarray | None = None,
    change: Callable[[tuple, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]] | None = None,
) -> dict[tuple, Gram]:
    """Sums of ``w``, ``w*a_i`` and ``w*a_i*a_j`` for ``a = [terms..., label]``.

    Rows with a NULL term or label are skipped.  Every task turns its Arrow
    batches into one ``a' W a`` matrix per group with NumPy, about the mean of its
    first batch; a Spark aggregate moves the partial sums (one row per task and
    group) to the common mean and adds them, so only one row per group reaches
    the driver.  With a known ``shift`` the tasks use it at once.
    ``change`` gets a group's key, rows and weights in the tasks and gives the label and
    weights to use instead.  Returns one ``Gram`` per value of the ``by`` columns (key ``()`` without grouping); the
    number of groups must be small: it is the number of folds or systems.
    """
    by = by or []
    cols = _design(terms, label)
    k = len(cols)
    complete = F.lit(True)
    for c in cols:
        complete = complete & c.isNotNull()
    w = weight if weight is not None else F.lit(1.0)
    base = df.where(complete).select(
        *by, w.cast("double").alias("_w"), F.array(*[c.cast("double") for c in cols]).alias("_a")
    )
    key_ddl = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in base.schema.fields if f.name in by)
    iu = np.triu_indices(k)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[tuple, list] = {}
        about = shift
        for pdf in batches:
            if pdf.empty:
                continue
            if about is None:
                about = np.stack(pdf["_a"].to_numpy()).astype(float, copy=False).mean(0)
            groups = [((), pdf)] if not by else pdf.groupby(by, sort=False, dropna=False)
            for key, part in groups:
                key = key if isinstance(key, tuple) else (key,)
                a = np.stack(part["_a"].to_numpy()).astype(float, copy=False)
                wv = part["_w"].to_numpy(dtype=float)
                if change is not None:
                    a[:, -1], wv = change(tuple(None if pd.isna(v) else v for v in key), a, wv)
                a = a - about
                aw = a * wv[:, None]
                stats = [wv.sum(), len(wv), aw.sum(0), (aw.T @ a)[iu]]
                acc[key] = [x + y for x, y in zip(acc[key], stats)] if key in acc else stats
        for key, (n, rows, s1, m1) in acc.items():
            out = {b: [v] for b, v in zip(by, key)}
            yield pd.DataFrame(out | {"_about": [about.tolist()], "_sums": [[float(n), float(rows), *s1, *m1]]})

    def moved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sums = []
            for about, own in zip(pdf["_about"], pdf["_sums"]):
                n, s1, d = own[0], own[2 : 2 + k], about - shift
                m1 = own[2 + k :] + (np.outer(s1, d) + np.outer(d, s1) + n * np.outer(d, d))[iu]
                sums.append([n, own[1], *(s1 + n * d), *m1])
            yield pdf.drop(columns=["_about"]).assign(_sums=sums)

    part = base.mapInPandas(partials, f"{key_ddl}_about array<double>, _sums array<double>")
    found = None
    try:
        if shift is None:
            found = part = part.persist()
            first = F.transform(F.slice("_sums", 3, k), lambda s, i: s + F.col("_sums")[0] * F.col("_about")[i])
            levels = part.select(array_to_vector(F.concat(F.slice("_sums", 1, 1), first)).alias("_v"))
            levels = levels.groupBy(F.lit(0).alias("_all")).agg(Summarizer.sum(F.col("_v")).alias("_v")).first()  # nothing, not an error, if there are no rows
            if levels is None or not levels["_v"][0]:
                return {}
            shift = levels["_v"].toArray()[1:] / levels["_v"][0]
            part = part.mapInPandas(moved, f"{key_ddl}_sums array<double>")
        total_vec = Summarizer.sum(F.col("_v")).alias("_v")
        vec = part.select(*by, array_to_vector("_sums").alias("_v"))
        grouped = vec.groupBy(*by, F.lit(0).alias("_all")).agg(total_vec).collect()  # no group, not an error, if there are no rows
    finally:
        if found is not None:
            found.unpersist()
    out: dict[tuple, Gram] = {}
    for row in grouped:
        v = row["_v"].toArray()
        if not v[1]:
            continue
        m = np.zeros((k, k))
        m[iu] = v[2 + k :]
        m = m + np.triu(m, 1).T
        out[tuple(row[: len(by)])] = Gram(float(v[0]), int(round(v[1])), v[2 : 2 + k].copy(), m, shift)
    return out


def total(grams: dict[tuple, Gram]) -> Gram:
    it = iter(grams.values())
    acc = next(it)
    for g in it:
        acc = acc + g
    return acc
