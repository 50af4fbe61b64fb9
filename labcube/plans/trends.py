"""Yearly trend of resistance per organism and antibiotic.

The model is log-odds of resistance = a + b x year, fitted by maximum likelihood to the yearly
numbers of resistant and tested first isolates.  Spark sums the isolates to one row per organism and
antibiotic with one number a year; Newton's method then runs on whole batches of such rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcube.config import DEFAULT_CONFIG, Config
from labcube.plans.isolates import antibiogram
from labcube.sources.schemas import struct
from labcube.sources.tables import Tables, load_tables

# Years that the trend covers; others are mistyped.
FIRST_YEAR, LAST_YEAR = 2019, 2024
# Standard errors on either side of a 95% interval.
INTERVAL = 1.96

FIT = struct("slope DOUBLE, error DOUBLE")


def has_trend(resistant: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Rows whose likelihood has one finite maximum.

    It has none if a year can be named up to which all isolates are resistant and from which none
    is, or the other way round; isolates of that year itself may be mixed.  ``resistant`` and
    ``others`` hold a column per year.
    """
    def ends(counts):
        found = counts > 0
        return found.argmax(1), counts.shape[1] - 1 - found[:, ::-1].argmax(1)

    (first_r, last_r), (first_o, last_o) = ends(resistant), ends(others)
    both = (resistant > 0).any(1) & (others > 0).any(1)
    return both & (last_r > first_o) & (last_o > first_r)


def fit(resistant: np.ndarray, tested: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Slope per column and its standard error for each row; NaN where there is no finite maximum.

    Newton steps are halved while they lower the likelihood, which is concave, so they reach its maximum.
    """
    resistant, tested = resistant.astype(float), tested.astype(float)
    good = has_trend(resistant, tested - resistant)
    slope, error = np.full(len(tested), np.nan), np.full(len(tested), np.nan)
    r, n = resistant[good], tested[good]
    if not len(n):
        return slope, error
    x = np.arange(n.shape[1]) - (n @ np.arange(n.shape[1]) / n.sum(1))[:, None]  # centred: a and b hardly interact
    likelihood = lambda a, b: (r * (a + b * x) - n * np.logaddexp(0, a + b * x)).sum(1)

    def information(a, b):
        p = 1 / (1 + np.exp(-(a + b * x)))
        w = n * p * (1 - p)
        return p, w.sum(1), (w * x).sum(1), (w * x * x).sum(1)

    share = r.sum(1) / n.sum(1)
    a, b = np.log(share / (1 - share))[:, None], np.zeros((len(n), 1))
    for _ in range(steps):
        p, w, wx, wxx = information(a, b)
        da, db = (r - n * p).sum(1), ((r - n * p) * x).sum(1)
        det = w * wxx - wx * wx
        step_a, step_b = ((wxx * da - wx * db) / det)[:, None], ((w * db - wx * da) / det)[:, None]
        before, size = likelihood(a, b), np.ones((len(n), 1))
        for _ in range(30):
            worse = likelihood(a + size * step_a, b + size * step_b) < before - 1e-9 * np.abs(before)
            if not worse.any():
                break
            size[worse] /= 2
        a, b = a + size * step_a, b + size * step_b
        if (np.abs(step_b) <= 1e-13 * (1 + np.abs(b))).all():
            break
    _, w, wx, wxx = information(a, b)
    slope[good], error[good] = b[:, 0], np.sqrt(w / (w * wxx - wx * wx))
    return slope, error


@F.pandas_udf(FIT)
def fitted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for resistant, tested in batches:
        slope, error = fit(np.stack(resistant), np.stack(tested)) if len(tested) else ([], [])
        yield pd.DataFrame({"slope": slope, "error": error})


def trends(tables: Tables, cfg: Config = DEFAULT_CONFIG, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Tested and resistant first isolates per organism and antibiotic, and the factor by which the odds change a year.

    The trend is NULL where the likelihood has no finite maximum.
    """
    years = range(first_year, last_year + 1)
    yearly = lambda name: F.array(*[F.sum(F.when(F.col("year") == y, F.col(name)).otherwise(0)) for y in years])
    counts = (
        antibiogram(tables, cfg).filter(F.col("year").between(first_year, last_year)).groupBy("organism", "antibiotic")
        .agg(F.sum("tested").alias("tested"), F.sum("resistant").alias("resistant"),
             yearly("resistant").alias("r"), yearly("tested").alias("n"))
        .withColumn("fit", fitted("r", "n"))
    )
    odds = lambda errors: F.exp(F.nanvl("fit.slope", F.lit(None)) + errors * F.col("fit.error"))
    return counts.select(
        "organism", "antibiotic", "tested", "resistant", odds(0).alias("odds_ratio"),
        odds(-INTERVAL).alias("ci_low"), odds(INTERVAL).alias("ci_high"))


def resistance_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether resistance rises or falls over the years, per organism and antibiotic."""
    return trends(load_tables(spark, data_dir))
