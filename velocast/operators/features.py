"""Feature recipes.

The *basic* recipe merges weather 4 into 3, labels the four coded columns and
takes the hour of the day.  The *encoded* recipe adds indicator columns for
every non-baseline label and standardises all twelve predictors with the
mean and sample standard deviation of the rows it is fitted on.

Both recipes are plain column expressions, so applying them is a narrow
projection with no shuffle; fitting the encoded recipe is one aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.functions.columns import (
    FACTOR_LEVELS,
    SEASON_LABELS,
    WEATHER_LABELS,
    YES_NO_LABELS,
    hour_of,
    indicator,
    label_factor,
    nan_to_null,
    recode_value,
)

BASIC_PREDICTORS = ["season", "holiday", "workingday", "weather", "temp", "atemp", "humidity", "windspeed", "hour"]
NUMERIC_PREDICTORS = ["temp", "atemp", "humidity", "windspeed", "hour"]
INDICATORS = [
    ("season", "Summer"),
    ("season", "Fall"),
    ("season", "Winter"),
    ("holiday", "Yes"),
    ("workingday", "Yes"),
    ("weather", "Mist"),
    ("weather", "Rain"),
]
ENCODED_PREDICTORS = NUMERIC_PREDICTORS + [f"{c}_{level}" for c, level in INDICATORS]


def basic_columns() -> dict[str, Column]:
    """Expressions of the nine basic predictors over a raw reading row."""
    return {
        "season": label_factor("season", SEASON_LABELS),
        "holiday": label_factor("holiday", YES_NO_LABELS),
        "workingday": label_factor("workingday", YES_NO_LABELS),
        "weather": label_factor(recode_value("weather", 4, 3), WEATHER_LABELS),
        "temp": nan_to_null("temp"),
        "atemp": nan_to_null("atemp"),
        "humidity": F.col("humidity"),
        "windspeed": nan_to_null("windspeed"),
        "hour": hour_of("datetime"),
    }


def basic_features(readings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Apply the basic recipe; ``keep`` columns (ids, label) pass through first."""
    keep = keep if keep is not None else ["reading_id"]
    exprs = basic_columns()
    return readings.select(*keep, *[e.alias(n) for n, e in exprs.items()])


def indicator_columns() -> dict[str, Column]:
    """Unstandardised encoded predictors over a basic-feature row."""
    out: dict[str, Column] = {n: F.col(n).cast("double") for n in NUMERIC_PREDICTORS}
    for c, level in INDICATORS:
        out[f"{c}_{level}"] = indicator(c, level)
    return out


def design_columns(readings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw readings to the twelve unstandardised encoded predictors in one projection."""
    keep = keep if keep is not None else ["reading_id"]
    basic = basic_columns()
    labels = {n: basic[n] for n in ("season", "holiday", "workingday", "weather")}
    exprs: dict[str, Column] = {n: basic[n].cast("double") for n in NUMERIC_PREDICTORS}
    for c, level in INDICATORS:
        exprs[f"{c}_{level}"] = (labels[c] == F.lit(level)).cast("double")
    return readings.select(*keep, *[e.alias(n) for n, e in exprs.items()])


def dummy_terms() -> list[tuple[str, str, str]]:
    """(column, level, term name) of the non-baseline labels, as in a model formula."""
    out = []
    for c in ("season", "holiday", "workingday", "weather"):
        for level in FACTOR_LEVELS[c][1:]:
            out.append((c, level, f"{c}{level}"))
    return out


def basic_design() -> list[tuple[str, Column]]:
    """Dummy-coded design of the basic predictors over raw reading rows.

    Terms follow the predictor order of the basic recipe: each coded column's
    non-baseline labels, then the numeric predictors.
    """
    basic = basic_columns()
    terms: list[tuple[str, Column]] = []
    for c, level, term in dummy_terms():
        terms.append((term, (basic[c] == F.lit(level)).cast("double")))
    for n in NUMERIC_PREDICTORS:
        terms.append((n, basic[n].cast("double")))
    return terms


@dataclass(frozen=True)
class ColumnStats:
    column: str
    mean: float
    sd: float
    n: int


class EncodedRecipe:
    """Standardisation fitted on training rows of the encoded design.

    ``fit`` is one distributed aggregate of sums and sums of squares; the
    fitted model only holds twelve means and standard deviations.
    """

    def __init__(self, columns: list[str] | None = None):
        self.columns = columns or list(ENCODED_PREDICTORS)

    def fit(self, design: DataFrame) -> "EncodedRecipeModel":
        aggs = [F.count(F.lit(1)).alias("n")]
        for c in self.columns:
            aggs.append(F.avg(c).alias(f"m_{c}"))
            aggs.append(F.stddev_samp(c).alias(f"s_{c}"))
        row = design.agg(*aggs).first()
        stats = [ColumnStats(c, row[f"m_{c}"], row[f"s_{c}"], row["n"]) for c in self.columns]
        return EncodedRecipeModel(stats)


class EncodedRecipeModel:
    def __init__(self, stats: list[ColumnStats]):
        self.stats = stats

    def standardized(self) -> dict[str, Column]:
        out = {}
        for s in self.stats:
            if s.sd is None or s.sd == 0 or s.sd != s.sd:
                # a constant column carries no information: it becomes 0 (NULL stays NULL)
                out[s.column] = F.when(F.col(s.column).isNotNull(), F.lit(0.0))
            else:
                out[s.column] = (F.col(s.column) - F.lit(s.mean)) / F.lit(s.sd)
        return out

    def transform(self, design: DataFrame, keep: list[str] | None = None) -> DataFrame:
        keep = keep if keep is not None else [c for c in design.columns if c not in self.columns_set]
        return design.select(*keep, *[e.alias(n) for n, e in self.standardized().items()])

    @property
    def columns_set(self) -> set[str]:
        return {s.column for s in self.stats}

    def statistics(self, spark) -> DataFrame:
        rows = [(s.column, float(s.mean), None if s.sd is None else float(s.sd), int(s.n)) for s in self.stats]
        return spark.createDataFrame(rows, "column string, mean double, sd double, n bigint")
