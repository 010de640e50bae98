"""Scalar column expressions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the coded columns, in level order; the first level is the baseline.
SEASON_LABELS = {1: "Spring", 2: "Summer", 3: "Fall", 4: "Winter"}
YES_NO_LABELS = {0: "No", 1: "Yes"}
WEATHER_LABELS = {1: "Sunny", 2: "Mist", 3: "Rain"}

FACTOR_LEVELS = {
    "season": list(SEASON_LABELS.values()),
    "holiday": list(YES_NO_LABELS.values()),
    "workingday": list(YES_NO_LABELS.values()),
    "weather": list(WEATHER_LABELS.values()),
}

CODED_COLUMNS = ["season", "holiday", "workingday", "weather"]
NUMERIC_CONTEXT = ["temp", "atemp", "humidity", "windspeed"]

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, and NULL, pass through."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def recode_value(c: str | Column, source: int, target: int) -> Column:
    """Replace one code by another; NULL stays NULL."""
    c = col_of(c)
    return F.when(c == source, F.lit(target)).otherwise(c)


def label_factor(c: str | Column, labels: Mapping[int, str]) -> Column:
    """Map codes to labels; codes without a label, and NULL, give NULL."""
    c = col_of(c)
    expr = None
    for code, label in labels.items():
        expr = F.when(c == code, F.lit(label)) if expr is None else expr.when(c == code, F.lit(label))
    return expr


def hour_of(c: str | Column) -> Column:
    """Hour of the day, 0-23, of a timestamp; minutes and seconds are ignored."""
    return F.hour(col_of(c))


def clamp_nonnegative(c: str | Column) -> Column:
    """Floor at zero; NULL stays NULL (unlike ``greatest``)."""
    c = col_of(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def timestamp_text(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text, midnight included."""
    return F.date_format(col_of(c), TIMESTAMP_TEXT)


def fold_of(id_col: str | Column, v: int, seed: int = 42) -> Column:
    """Cross-validation fold from a hash of the row id.

    The fold is the integer value of the first eight hex digits of
    md5('<seed>:<id>') modulo v, so it depends only on the id, never on row
    order or partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(id_col).cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (head % F.lit(v)).cast("int")


def indicator(c: str | Column, level: str) -> Column:
    """1.0 when the label equals ``level``, 0.0 otherwise, NULL when the label is NULL."""
    return (col_of(c) == F.lit(level)).cast("double")


def all_not_null(cols: Sequence[str | Column]) -> Column:
    expr = F.lit(True)
    for c in cols:
        expr = expr & col_of(c).isNotNull()
    return expr
