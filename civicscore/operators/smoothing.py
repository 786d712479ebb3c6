"""Turnout of small precincts, drawn toward their county and the whole election.

The turnout rate of a precinct is taken as ``m + a + b + noise``: the election's mean, the county's
and the precinct's own deviation, and chance, whose variance follows from the number of voters. The
variances of county and precinct deviations maximize the likelihood. Each step of that search is one
aggregate over the precincts by county, of which only sums of six values reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicscore.sources.voter_file import _q
from civicscore.spec import VoterSpec

START_VARIANCE = 0.01
MAX_STEPS = 200
TOLERANCE = 1e-10


def precinct_turnout(cleaned: DataFrame, spec: VoterSpec) -> DataFrame:
    """Eligible voters, votes and ``raw_turnout`` per election, county and precinct with anyone eligible."""
    counts = []
    for i, c in enumerate(spec.cleaned_columns):
        counts += [F.count(_q(c)).alias(f"__n{i}"), F.count_if(F.col(_q(c)) == 1).alias(f"__v{i}")]
    cells = [
        F.struct(F.lit(e.code).alias("election"), F.col(f"__n{i}").alias("eligible"), F.col(f"__v{i}").alias("voted"))
        for i, e in enumerate(spec.elections)
    ]
    wide = cleaned.groupBy("county_code", "precinct").agg(*counts)
    long = wide.select("county_code", "precinct", F.explode(F.array(*cells)).alias("c")).where("c.eligible > 0")
    return long.select("c.election", "county_code", "precinct", "c.eligible", "c.voted", (F.col("c.voted") / F.col("c.eligible")).alias("raw_turnout"))


def _county_levels(cells: DataFrame, a: float, b: float) -> DataFrame:
    """Per election and county: weighted sums over precincts, and the expected ``level`` (m + a) given the variances.

    ``w<i>y<j>`` sums the i-th power of a precinct's weight times the j-th power of its turnout.
    """
    spread = F.lit(b) + F.col("noise")
    powers = ((1, 0), (1, 1), (1, 2), (2, 0), (2, 1), (2, 2), (3, 0))
    sums = [F.sum(F.pow(1 / spread, F.lit(i)) * F.pow("raw_turnout", F.lit(j))).alias(f"w{i}y{j}") for i, j in powers]
    counties = cells.groupBy("election", "county_code").agg(F.sum(F.log(spread)).alias("log_spread"), *sums)
    counties = counties.withColumn("shrink", 1 / (1 + F.lit(a) * F.col("w1y0")))
    election = Window.partitionBy("election")  # one row for each county
    mean = F.sum(F.expr("shrink * w1y1")).over(election) / F.sum(F.expr("shrink * w1y0")).over(election)
    return counties.withColumn("mean", mean).withColumn("level", F.col("shrink") * (F.col("mean") + F.lit(a) * F.col("w1y1")))


def _likelihood(cells: DataFrame, variances: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood at the best means, its slope in both variances, and the expected information."""
    a, b = map(float, variances)
    counties = _county_levels(cells, a, b).withColumn("a", F.lit(a)).withColumn("off", F.expr("w1y1 - mean * w1y0"))
    s = counties.selectExpr(
        "-sum(log_spread - ln(shrink) + w1y2 - 2 * mean * w1y1 + mean * mean * w1y0 - a * shrink * off * off) / 2 AS value",
        "-sum(shrink * w1y0 - pow(shrink * off, 2)) / 2 AS slope_a",
        "-sum(w1y0 - a * shrink * w2y0 - (w2y2 - 2 * level * w2y1 + level * level * w2y0)) / 2 AS slope_b",
        "sum(pow(shrink * w1y0, 2)) / 2 AS aa",
        "sum(shrink * shrink * w2y0) / 2 AS ab",
        "sum(w2y0 - 2 * a * shrink * w3y0 + pow(a * shrink * w2y0, 2)) / 2 AS bb",
    ).first()
    return s.value, np.array([s.slope_a, s.slope_b]), np.array([[s.aa, s.ab], [s.ab, s.bb]])


def fit_variances(cells: DataFrame) -> tuple[float, float]:
    """The variances between counties and between precincts of a county, by Fisher scoring; never negative.

    ``cells`` has ``election``, ``county_code``, ``raw_turnout`` and ``noise``, its variance by chance.
    """
    at = np.array([START_VARIANCE, START_VARIANCE])
    value, slope, information = _likelihood(cells, at)
    for _ in range(MAX_STEPS):
        free = (at > 0) | (slope > 0)
        step = np.zeros(2)
        if free.any():
            step[free] = np.linalg.lstsq(information[np.ix_(free, free)], slope[free], rcond=None)[0]
        while True:
            new = np.maximum(at + step, 0.0)
            moved = np.abs(new - at).max()
            if moved <= TOLERANCE * max(at.max(), TOLERANCE):
                return float(new[0]), float(new[1])
            trial = _likelihood(cells, new)
            if trial[0] >= value - 1e-12 * abs(value):
                break
            step /= 2
        at, (value, slope, information) = new, trial
    raise RuntimeError(f"no variances of precinct turnout found in {MAX_STEPS} steps")


def smooth_precinct_turnout(cells: DataFrame) -> DataFrame:
    """Add ``smoothed_turnout`` to the rows of :func:`precinct_turnout`, which are read many times.

    The fewer voters a precinct has, the closer it lies to its county's level, and a county with few
    precincts to the election's. It always lies between 0 and 1. Where nobody or everybody
    voted in the whole election, it is that rate.
    """
    overall = cells.groupBy("election").agg((F.sum("voted") / F.sum("eligible")).alias("overall"))
    cells = cells.join(F.broadcast(overall), "election").withColumn("noise", F.expr("overall * (1 - overall) / eligible"))
    varied = cells.where("noise > 0")
    columns = ["election", "county_code", "precinct", "eligible", "voted", "raw_turnout"]
    if varied.isEmpty():
        return cells.select(*columns, F.col("overall").alias("smoothed_turnout"))
    a, b = fit_variances(varied)
    levels = _county_levels(varied, a, b).select(F.col("election").alias("__e"), F.col("county_code").alias("__c"), "level")
    joined = cells.join(levels, (F.col("election") == F.col("__e")) & F.col("county_code").eqNullSafe(F.col("__c")), "left")
    own = F.lit(b) / (F.lit(b) + F.col("noise"))
    smoothed = F.when(F.col("noise") > 0, F.col("level") + own * (F.col("raw_turnout") - F.col("level"))).otherwise(F.col("overall"))
    return joined.select(*columns, F.least(F.greatest(smoothed, F.lit(0.0)), F.lit(1.0)).alias("smoothed_turnout"))
