"""Linear-family models fitted from distributed cross-product sums.

* ``ols`` — least squares with intercept; a column that is a linear
  combination of earlier ones is *aliased* (NULL estimate), as in a model
  formula fit.
* ``poisson_irls`` — Poisson regression with log link by iteratively
  reweighted least squares; each iteration is one weighted ``cross_products``
  pass, in which the tasks apply the current coefficients with NumPy.
* ``elastic_net`` — the penalised least squares objective
  ``sum((y - b0 - z.b)^2)/(2n) + penalty*(mixture*|b|_1 + (1-mixture)*|b|^2/2)``
  on predictors standardised with the fitted rows' mean and sample sd,
  solved for a whole grid at once by vectorised coordinate descent on the
  Gram matrix, then polished by an exact solve on the active set.

Coefficients are returned on the raw predictor scale as well, so scoring is a
single column expression and needs no standardising projection.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.operators.gram import Gram, cross_products
from velocast.operators.stats import t_two_sided_p

INTERCEPT = "(Intercept)"


@dataclass
class LinearFit:
    """Intercept and slopes on the raw predictor scale; ``None`` marks an aliased term."""

    terms: list[str]
    intercept: float
    coefficients: list[float | None]
    std_errors: list[float | None] = field(default_factory=list)
    intercept_se: float | None = None
    df_resid: float | None = None
    n: float = 0.0

    def estimates(self) -> dict[str, float | None]:
        out = {INTERCEPT: self.intercept}
        out.update(dict(zip(self.terms, self.coefficients)))
        return out

    def predictor(self, columns: list[Column], guard: list[Column] | None = None) -> Column:
        """``intercept + sum(b_j * x_j)``; aliased terms count as 0.

        The result is NULL when any ``guard`` column (default: all predictor
        columns) is NULL, even if its coefficient is 0.
        """
        expr = F.lit(float(self.intercept))
        for b, c in zip(self.coefficients, columns):
            if b is not None and b != 0.0:
                expr = expr + F.lit(float(b)) * c
        cond = F.lit(True)
        for c in guard if guard is not None else columns:
            cond = cond & c.isNotNull()
        return F.when(cond, expr)

    def table(self) -> list[tuple]:
        """Rows ``(term, estimate, std_error, statistic, p_value)``, intercept first."""
        rows = []
        est = [self.intercept] + list(self.coefficients)
        ses = [self.intercept_se] + list(self.std_errors or [None] * len(self.terms))
        for term, b, se in zip([INTERCEPT] + self.terms, est, ses):
            if b is None or se is None or se != se:
                rows.append((term, b, None, None, None))
                continue
            stat = b / se if se > 0 else None
            p = t_two_sided_p(stat, self.df_resid) if stat is not None and self.df_resid else None
            rows.append((term, float(b), float(se), stat, p))
        return rows


def _select_columns(g: Gram, p: int, tol: float = 1e-9) -> list[int]:
    """The first ``p`` columns that are no linear combination of earlier ones.

    A column is aliased if its residual sum of squares after the kept earlier
    columns is (relatively) zero, or no more than the noise of a constant column.
    """
    c, noise = g.centered, g.noise
    kept: list[int] = []
    for j in range(p):
        if c[j, j] <= noise[j]:
            continue
        resid = c[j, j]
        if kept:
            v = c[kept, j]
            resid = resid - v @ np.linalg.solve(c[np.ix_(kept, kept)], v)
        if resid > tol * c[j, j] and resid > noise[j]:
            kept.append(j)
    return kept


def ols_from_gram(g: Gram, terms: list[str], with_inference: bool = True) -> LinearFit:
    """Least squares with intercept from the sums of ``[x, y]`` (y last)."""
    p = len(terms)
    c = g.centered
    mu = g.mean
    kept = _select_columns(g, p)
    beta = np.zeros(p)
    if kept:
        a = c[np.ix_(kept, kept)]
        beta_k = np.linalg.solve(a, c[kept, p])
        beta[kept] = beta_k
    intercept = mu[p] - float(beta[:p] @ mu[:p])
    coefs: list[float | None] = [float(beta[j]) if j in kept else None for j in range(p)]
    fit = LinearFit(terms, float(intercept), coefs, n=g.n)
    if not with_inference:
        return fit
    df_resid = g.n - (len(kept) + 1)
    if kept:
        sse = c[p, p] - float(c[kept, p] @ beta[kept])
    else:
        sse = c[p, p]
    sse = max(sse, 0.0)
    fit.df_resid = df_resid
    if df_resid <= 0:
        fit.std_errors = [None] * p
        return fit
    sigma2 = sse / df_resid
    ses: list[float | None] = [None] * p
    if kept:
        inv = np.linalg.inv(c[np.ix_(kept, kept)])
        for idx, j in enumerate(kept):
            ses[j] = math.sqrt(max(sigma2 * inv[idx, idx], 0.0))
        mk = mu[kept]
        fit.intercept_se = math.sqrt(max(sigma2 * (1.0 / g.n + mk @ inv @ mk), 0.0))
    else:
        fit.intercept_se = math.sqrt(sigma2 / g.n)
    fit.std_errors = ses
    return fit


def determined(g: Gram, fit: LinearFit, columns: list[Column], tol: float = 1e-6) -> Column:
    """Whether the fitted rows determine a row's prediction.

    In the fitted rows an aliased predictor follows from the kept ones.  Where it
    doesn't in a new row, any prediction would do.
    """
    kept = [j for j, b in enumerate(fit.coefficients) if b is not None]
    c, mu = g.centered, g.mean
    holds = F.lit(True)
    for j, b in enumerate(fit.coefficients):
        if b is None:
            gap = columns[j] - F.lit(float(mu[j]))
            for i, a in zip(kept, np.linalg.solve(c[np.ix_(kept, kept)], c[kept, j]) if kept else []):
                gap = gap - F.lit(float(a)) * (columns[i] - F.lit(float(mu[i])))
            holds = holds & (F.abs(gap) <= tol * max(1.0, float(np.hypot(mu[j], np.sqrt(c[j, j] / g.n)))))
    return holds


def ols(df: DataFrame, terms: list[tuple[str, Column]], label: Column, by: list[str] | None = None) -> dict[tuple, LinearFit]:
    """Least squares per group of ``by`` (one fit without it), from one aggregate."""
    grams = cross_products(df, terms, label, by=by)
    names = [n for n, _ in terms]
    return {k: ols_from_gram(g, names) for k, g in grams.items()}


def working_response(fits: dict[tuple, tuple[float, np.ndarray]] | None, key: tuple, a: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Response and weights of the next Poisson step for rows ``[x, y]``, from the group's intercept and slopes or else from ``y``."""
    y = a[:, -1]
    if fits is None:
        eta = np.log(y + 0.1)
    else:
        intercept, slopes = fits[key]
        eta = intercept + a[:, :-1] @ slopes
    mu = np.exp(eta)
    return eta + (y - mu) / mu, weight * mu


def poisson_irls(
    df: DataFrame,
    terms: list[tuple[str, Column]],
    label: Column,
    max_iter: int = 50,
    tol: float = 1e-10,
    weight: Column | None = None,
) -> LinearFit:
    """Maximum-likelihood Poisson regression with log link and intercept.

    A row with ``weight`` w and the mean label of w rows counts as those rows.
    """
    return poisson_by_group(df, terms, label, [], max_iter, tol, weight)[()]


def poisson_by_group(
    df: DataFrame,
    terms: list[tuple[str, Column]],
    label: Column,
    by: list[str],
    max_iter: int = 50,
    tol: float = 1e-10,
    weight: Column | None = None,
) -> dict[tuple, LinearFit]:
    """One Poisson regression for each value of the ``by`` columns, all in the same passes.

    Each iteration aggregates the weighted sums of ``[x, z]`` with weight ``mu`` and
    working response ``z = eta + (y - mu)/mu``; the driver solves a ``p x p`` system
    for each group.  Aliased columns are found on the first iteration.  The fit is
    done when no group's linear predictor moves by more than ``tol``.
    """
    names = [n for n, _ in terms]
    cols = [c for _, c in terms]
    p = len(names)
    complete = F.lit(True)
    for c in cols + [label]:
        complete = complete & c.isNotNull()
    rows = df.where(complete)
    base = cross_products(rows, terms, label, weight=weight, by=by)
    kept = {key: _select_columns(g, p) for key, g in base.items()}
    fits = {
        key: LinearFit(names, math.log(g.mean[p]), [0.0 if j in kept[key] else None for j in range(p)], n=g.n)
        for key, g in base.items()
    }
    for step in range(max_iter):
        # the usual GLM start, mu = y + 0.1: one Newton step from it lands close to the optimum
        current = {key: (fit.intercept, np.array([b or 0.0 for b in fit.coefficients])) for key, fit in fits.items()} if step else None
        known = next(iter(base.values())).shift if base else None
        sums = cross_products(rows, terms, label, weight=weight, by=by, shift=known, change=functools.partial(working_response, current))
        change = 0.0
        for key, old in fits.items():
            sub = ols_from_gram(sums[key].columns([*kept[key], p]), [names[j] for j in kept[key]], with_inference=False)
            new = LinearFit(names, sub.intercept, [None] * p, n=old.n)
            for j, b in zip(kept[key], sub.coefficients):
                new.coefficients[j] = b
            # how far the linear predictor moves, on average over the rows: collinear columns don't disturb it
            step_by = np.array([(b or 0.0) - (a or 0.0) for a, b in zip(old.coefficients, new.coefficients)])
            level = new.intercept - old.intercept + step_by @ base[key].mean[:p]
            spread = step_by @ base[key].centered[:p, :p] @ step_by / base[key].n
            change = max(change, abs(level), math.sqrt(max(spread, 0.0)))
            fits[key] = new
        if step > 0 and change < tol or not fits:
            return fits
    raise RuntimeError(f"Poisson regression did not converge in {max_iter} steps")


# ---------------------------------------------------------------------------
# Elastic net on standardised predictors


@dataclass
class Standardized:
    """The elastic-net problem in standardised coordinates for one set of fitted rows."""

    g: np.ndarray  # (p, p) z'z / n over kept columns
    c: np.ndarray  # (p,) z'(y - ybar) / n
    mean: np.ndarray  # (p,) predictor means
    sd: np.ndarray  # (p,) sample sds (0 for constant columns)
    ybar: float
    keep: np.ndarray  # bool (p,)


def standardize(gram: Gram, p: int) -> Standardized:
    n = gram.n
    cen = gram.centered
    mean = gram.mean[:p]
    var = np.diag(cen)[:p] / (n - 1) if n > 1 else np.zeros(p)
    sd = np.sqrt(np.maximum(var, 0.0))
    keep = np.diag(cen)[:p] > gram.noise[:p]
    sdk = np.where(keep, sd, 1.0)
    gmat = cen[:p, :p] / np.outer(sdk, sdk) / n
    cvec = cen[:p, p] / sdk / n
    gmat = np.where(np.outer(keep, keep), gmat, 0.0)
    cvec = np.where(keep, cvec, 0.0)
    return Standardized(gmat, cvec, mean, np.where(keep, sd, 0.0), float(gram.mean[p]), keep)


def _soft(x: np.ndarray, t: np.ndarray) -> np.ndarray:
    return np.sign(x) * np.maximum(np.abs(x) - t, 0.0)


def elastic_net_path(prob: Standardized, penalties: np.ndarray, mixtures: np.ndarray, tol: float = 1e-12, max_sweeps: int = 3000) -> np.ndarray:
    """Standardised slopes ``(K, p)`` for the K configurations ``(penalty, mixture)``."""
    return elastic_net_paths([prob], penalties, mixtures, tol, max_sweeps)[0]


def elastic_net_paths(
    probs: list[Standardized], penalties: np.ndarray, mixtures: np.ndarray, tol: float = 1e-12, max_sweeps: int = 3000
) -> np.ndarray:
    """Standardised slopes ``(F, K, p)`` for F problems (folds) and K configurations.

    Coordinate descent runs on all problems and configurations at once; each
    configuration is then polished by an exact solve on its active set, kept
    when the optimality conditions hold.
    """
    lam = np.asarray(penalties, dtype=float)
    alpha = np.asarray(mixtures, dtype=float)
    nf, k = len(probs), len(lam)
    p = len(probs[0].c)
    g = np.stack([pr.g for pr in probs])  # (F, p, p)
    c = np.stack([pr.c for pr in probs])  # (F, p)
    keep = np.stack([pr.keep for pr in probs])  # (F, p)
    l1 = (lam * alpha)[None, :]
    l2 = (lam * (1.0 - alpha))[None, :]
    b = np.zeros((nf, k, p))
    diag = np.einsum("fjj->fj", g)
    done = np.zeros((nf, k), dtype=bool)
    sweeps = 0
    while sweeps < max_sweeps and not done.all():
        for _ in range(25):
            delta = 0.0
            for j in range(p):
                gj = g[:, :, j]
                r = c[:, j][:, None] - np.einsum("fkp,fp->fk", b, gj) + b[:, :, j] * diag[:, j][:, None]
                denom = diag[:, j][:, None] + l2
                new = np.where(keep[:, j][:, None], _soft(r, l1) / np.where(denom > 0, denom, 1.0), 0.0)
                new = np.where(done, b[:, :, j], new)
                delta = max(delta, float(np.max(np.abs(new - b[:, :, j]))))
                b[:, :, j] = new
            sweeps += 1
            if delta < tol:
                break
        for f in range(nf):
            idx = [j for j in range(p) if keep[f, j]]
            for i in range(k):
                if done[f, i]:
                    continue
                polished = _polish(g[f], c[f], b[f, i], idx, l1[0, i], l2[0, i])
                if polished is not None:
                    b[f, i] = polished
                    done[f, i] = True
        if delta < tol:
            break
    else:
        if not done.all():
            raise RuntimeError(f"elastic net did not converge in {max_sweeps} sweeps")
    return b


def _polish(g: np.ndarray, c: np.ndarray, b: np.ndarray, idx: list[int], l1: float, l2: float) -> np.ndarray | None:
    """Exact solution on the active set and signs of ``b``, or None if it is not optimal."""
    p = len(c)
    active = [j for j in idx if b[j] != 0.0]
    trial = np.zeros(p)
    if active:
        sign = np.sign(b[active])
        a = g[np.ix_(active, active)] + l2 * np.eye(len(active))
        try:
            sol = np.linalg.solve(a, c[active] - l1 * sign)
        except np.linalg.LinAlgError:
            return None
        if np.any(np.sign(sol) != sign):
            return None
        trial[active] = sol
    grad = c - g @ trial
    for j in idx:
        if j not in active and abs(grad[j]) > l1 * (1 + 1e-9) + 1e-14:
            return None
    return trial


def raw_scale(prob: Standardized, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert standardised slopes ``(K, p)`` to raw-scale intercepts ``(K,)`` and slopes."""
    sd = np.where(prob.keep, prob.sd, 1.0)
    beta = np.where(prob.keep, b / sd, 0.0)
    intercept = prob.ybar - beta @ prob.mean
    return intercept, beta


def elastic_net_grid(penalty_levels: int = 10) -> list[tuple[float, float]]:
    """The regular grid: penalty 10^(-10 + 10 i/(L-1)) by mixture i/(L-1), mixture major."""
    out = []
    for mi in range(penalty_levels):
        for pi in range(penalty_levels):
            out.append((10.0 ** (-10.0 + 10.0 * pi / (penalty_levels - 1)), mi / (penalty_levels - 1)))
    return out


def fit_from_standardized(prob: Standardized, terms: list[str], b_row: np.ndarray) -> LinearFit:
    intercept, beta = raw_scale(prob, b_row[None, :])
    return LinearFit(terms, float(intercept[0]), [float(x) for x in beta[0]])


def penalized_fit(g: Gram, terms: list[str], penalty: float, mixture: float) -> LinearFit:
    """Elastic net with one configuration from the sums of ``[x, y]``."""
    problem = standardize(g, len(terms))
    return fit_from_standardized(problem, terms, elastic_net_path(problem, np.array([penalty]), np.array([mixture]))[0])
