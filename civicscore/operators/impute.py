"""Shrinking short-history scores toward established peers of the same birth decade.

For a voter eligible in ``n`` elections with score ``s`` (null read as 0) and the
mean ``m`` of established voters (``n >= num_valid``) of the same birth decade::

    imputed = s                                        if n >= num_valid
            = (n * s + (num_valid - n) * m) / num_valid  otherwise

When a decade has no established voter, ``m`` is the mean over all established
voters; when nobody is established the imputed score is null everywhere. The prior
table has one row per birth decade present (at most 1,000, since years have four
digits) plus a global row, so it is broadcast.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicscore.operators.history import n_eligible_expr, n_voted_expr
from civicscore.spec import IMPUTED_TURNOUT, N_ELIGIBLE, NORMALIZED_TURNOUT, YEAR_OF_BIRTH, VoterSpec

# The pandas functions below run in Python workers; ship them with the task (by value)
# so executors need pandas and numpy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def birth_decade(year_col: str = YEAR_OF_BIRTH):
    """``floor(year / 10)``, the decade index (1980s -> 198)."""
    return F.floor(F.col(year_col) / 10).cast("int")


def impute_recent_registrants(scored: DataFrame, spec: VoterSpec) -> DataFrame:
    """Add ``n_eligible`` and ``imputed_turnout``; ``normalized_turnout`` is left as it is.

    ``scored`` carries the cleaned columns, ``year_of_birth`` and ``normalized_turnout``.
    """
    k = spec.num_valid
    df = scored.withColumn(N_ELIGIBLE, n_eligible_expr(spec)).withColumn("__decade", birth_decade())
    df = df.withColumn("__s", F.coalesce(F.col(NORMALIZED_TURNOUT), F.lit(0.0)))
    established = F.col(N_ELIGIBLE) >= k
    # One aggregate per decade; the overall mean comes from the same (tiny) result.
    stats = df.where(established).groupBy("__decade").agg(
        F.sum("__s").alias("__sum"), F.count(F.lit(1)).alias("__cnt")
    )
    decade_means = stats.select("__decade", (F.col("__sum") / F.col("__cnt")).alias("__m_decade"))
    overall = stats.agg((F.sum("__sum") / F.sum("__cnt")).alias("__m_all"))
    joined = df.join(F.broadcast(decade_means), "__decade", "left").crossJoin(F.broadcast(overall))
    m = F.coalesce(F.col("__m_decade"), F.col("__m_all"))
    n = F.col(N_ELIGIBLE)
    shrunk = (n * F.col("__s") + (F.lit(k) - n) * m) / F.lit(float(k))
    imputed = (
        F.when(F.col("__m_all").isNull(), F.lit(None).cast("double"))
        .when(established, F.col("__s"))
        .otherwise(shrunk)
    )
    return joined.withColumn(IMPUTED_TURNOUT, imputed).drop("__decade", "__s", "__m_decade", "__m_all")


# Beta-binomial prior ---------------------------------------------------------------
#
# For voters with n eligible elections and x votes, the beta-binomial likelihood of
# a prior Beta(alpha, beta) depends on the data only through the histogram of
# (n, x) pairs. Spark reduces each birth decade to that histogram (at most
# E * (E + 3) / 2 rows, whatever the number of voters), and the maximization then
# runs per decade on the histogram alone.

PRIOR_SCHEMA = "birth_decade int, voters bigint, alpha double, beta double, prior_mean double"


def _tallies(n: np.ndarray, x: np.ndarray, w: np.ndarray):
    """Weights of the log terms: A[i] = #(x > i), B[i] = #(n - x > i), N[i] = #(n > i)."""
    top = int(n.max()) if len(n) else 0
    i = np.arange(top)[:, None]
    a = ((x[None, :] > i) * w[None, :]).sum(axis=1)
    b = (((n - x)[None, :] > i) * w[None, :]).sum(axis=1)
    t = ((n[None, :] > i) * w[None, :]).sum(axis=1)
    return np.arange(top, dtype=float), a, b, t


def _falling_root(f, low: float, high: float) -> float:
    """Where ``f`` turns from positive to negative, by bisection."""
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if f(middle) > 0 else (low, middle)
    return (low + high) / 2


def fit_beta_binomial(n: np.ndarray, x: np.ndarray, w: np.ndarray):
    """Maximum-likelihood ``(alpha, beta)`` for counts ``x`` out of ``n``, weighted by ``w``.

    The search runs over the mean and the spread ``1 / (alpha + beta)``, in which the
    likelihood stays smooth up to the binomial limit at spread 0. Returns ``(None, None)``
    where no finite pair is best: for all-zero or all-full histories, for histories less
    spread than a binomial, for ones that are each all-zero or all-full, and where every voter
    has a single election, which determines the mean but no spread.
    """
    i, A, B, N = _tallies(n, x, w)
    if len(i) == 0 or A.sum() == 0 or B.sum() == 0 or N[i > 0].sum() == 0:
        return None, None

    def mean(spread: float) -> float:
        def slope(logit: float) -> float:
            m, rest = 1 / (1 + np.exp(-logit)), 1 / (1 + np.exp(logit))
            return (A / (m + i * spread)).sum() - (B / (rest + i * spread)).sum()

        return 1 / (1 + np.exp(-_falling_root(slope, -35.0, 35.0)))

    def slope(log_spread: float) -> float:
        r = np.exp(log_spread)
        m = mean(r)
        return (i * (A / (m + i * r) + B / (1 - m + i * r) - N / (1 + i * r))).sum()

    def likelihood(r: float) -> float:
        m = mean(r)
        with np.errstate(divide="ignore", invalid="ignore"):
            terms = [np.where(c > 0, c * np.log(v + i * r), 0).sum() for c, v in ((A, m), (B, 1 - m), (N, 1.0))]
        return terms[0] + terms[1] - terms[2]

    grid = np.linspace(np.log(1e-12), np.log(1e8), 93)
    slopes = [slope(g) for g in grid]
    peaks = [np.exp(_falling_root(slope, a, b)) for a, b, s, t in zip(grid, grid[1:], slopes, slopes[1:]) if s > 0 >= t]
    # A local peak is the answer unless one of the limits is better.
    best = max(peaks, key=likelihood, default=None)
    if best is None or likelihood(best) < max(likelihood(0.0), likelihood(np.exp(grid[-1]))):
        return None, None
    m = mean(best)
    return float(m / best), float((1 - m) / best)


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    decade = int(pdf["birth_decade"].iloc[0])
    n = pdf["n"].to_numpy(dtype=np.int64)
    x = pdf["x"].to_numpy(dtype=np.int64)
    w = pdf["w"].to_numpy(dtype=float)
    alpha, beta = fit_beta_binomial(n, x, w)
    mean = None if alpha is None else alpha / (alpha + beta)
    return pd.DataFrame(
        {
            "birth_decade": [decade],
            "voters": [int(w.sum())],
            "alpha": [alpha],
            "beta": [beta],
            "prior_mean": [mean],
        }
    )


def history_counts(cleaned: DataFrame, spec: VoterSpec) -> DataFrame:
    """Add ``n_eligible``, ``n_voted`` and ``birth_decade`` (e.g. 1980) to cleaned rows."""
    return cleaned.select(
        "*",
        n_eligible_expr(spec).alias(N_ELIGIBLE),
        n_voted_expr(spec).alias("n_voted"),
        (F.floor(F.col(YEAR_OF_BIRTH) / 10) * 10).cast("int").alias("birth_decade"),
    )


def fit_beta_prior(counted: DataFrame) -> DataFrame:
    """Per birth decade: voters with ``n_eligible >= 1`` and the fitted Beta prior.

    ``counted`` carries ``birth_decade``, ``n_eligible`` and ``n_voted``. Spark
    aggregates it to the (decade, n, x) histogram; each decade's histogram is fitted
    in one ``applyInPandas`` group of bounded size.
    """
    hist = (
        counted.where(F.col(N_ELIGIBLE) >= 1)
        .groupBy("birth_decade", F.col(N_ELIGIBLE).alias("n"), F.col("n_voted").alias("x"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    return hist.groupBy("birth_decade").applyInPandas(_fit_group, PRIOR_SCHEMA)


def bayes_smoothed_turnout(counted: DataFrame, prior: DataFrame) -> DataFrame:
    """Posterior mean turnout ``(n_voted + alpha) / (n_eligible + alpha + beta)`` per row.

    The prior has one row per birth decade (at most 1,000 for four-digit years) and
    is broadcast. A row with no eligible election gets the prior mean; a decade
    without a finite prior gives null.
    """
    p = F.broadcast(prior.select("birth_decade", "alpha", "beta"))
    joined = counted.join(p, "birth_decade", "left")
    smoothed = (F.col("n_voted") + F.col("alpha")) / (F.col(N_ELIGIBLE) + F.col("alpha") + F.col("beta"))
    return joined.withColumn("smoothed_turnout", smoothed)
