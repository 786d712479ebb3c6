"""How good scores are: a backtest over past elections, and calibrated forecasts of turnout.

Voters are first reduced to counts by election, score and outcome, so what is sorted or fitted
afterwards is a table of distinct scores, whatever the number of voters.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicscore.functions.dates import date_literal, parse_text_date
from civicscore.session import materialize
from civicscore.sources.voter_file import _q
from civicscore.spec import EFFECTIVE_REG_DATE, NORMALIZED_TURNOUT, VoterSpec

#: Decimals of a score in calibration, which bound the number of distinct scores.
SCORE_DECIMALS = 6


def backtest_scores(weighted: DataFrame, spec: VoterSpec) -> DataFrame:
    """Per election: how well scores built only from earlier elections tell voters from non-voters.

    ``weighted`` carries the cleaned and weighted votes. A voter takes part in the test of an
    election if registered by its day or recorded in an earlier election. The score is the
    total of earlier weighted votes, scaled within first-election cohorts. ``auc`` is the share of
    pairs of a voter and a non-voter in which the voter scores higher, ties counting half. All
    elections are tested in one pass.
    """
    registered = parse_text_date(F.col(_q(spec.reg_col)), spec.date_format, spec.date_shape)
    tested = [e for e in spec.elections if e.date > spec.elections[0].date]

    def trial(election):
        earlier = [F.coalesce(F.col(_q(e.weighted)), F.lit(0.0)) for e in spec.elections if e.date < election.date]
        on = date_literal(election.date)
        takes_part = registered.isNotNull() & ((registered <= on) | (F.col(EFFECTIVE_REG_DATE) < on))
        row = F.struct(F.lit(election.code).alias("election"), reduce(add, earlier).alias("past"), F.col(_q(election.cleaned)).alias("vote"))
        return F.when(takes_part, row)

    spark = weighted.sparkSession
    every = spark.createDataFrame([(e.code,) for e in tested], "election string")
    if not tested:
        return every.selectExpr("election", "0L voters", "0L voted", "0D mean_score_voted", "0D mean_score_not_voted", "0D auc")
    trials = weighted.select(F.col(EFFECTIVE_REG_DATE).alias("cohort"), F.explode(F.array(*map(trial, tested))).alias("t"))
    counts = trials.where("t is not null").groupBy("cohort", "t.election", "t.past")
    counts = materialize(counts.agg(F.count("*").alias("n"), F.count_if(F.col("t.vote") == 1).alias("yes"), F.count_if(F.col("t.vote") == 0).alias("no")))
    tops = counts.groupBy("election", "cohort").agg(F.max("past").alias("top"))  # at most a row for two elections
    score = F.round(F.when(F.col("top") > 0, F.col("past") / F.col("top")).otherwise(0.0), 9)
    scored = counts.join(F.broadcast(tops), ["election", "cohort"]).groupBy("election", score.alias("score"))
    scored = scored.agg(*[F.sum(c).alias(c) for c in ("n", "yes", "no")])
    lower = F.sum("no").over(Window.partitionBy("election").orderBy("score")) - F.col("no")
    won = F.col("yes").cast("double") * (lower + F.col("no") / 2)
    mean = lambda c: F.try_divide(F.sum(F.col("score") * F.col(c)), F.sum(c))
    result = scored.withColumn("won", won).groupBy("election").agg(
        F.sum("n").alias("voters"),
        F.sum("yes").alias("voted"),
        mean("yes").alias("mean_score_voted"),
        mean("no").alias("mean_score_not_voted"),
        F.try_divide(F.sum("won"), F.sum("yes").cast("double") * F.sum("no")).alias("auc"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return every.join(result, "election", "left").select("election", zero("voters"), zero("voted"), "mean_score_voted", "mean_score_not_voted", "auc")


def with_vote_probability(scored: DataFrame, labels: DataFrame, out_col: str = "p_vote") -> DataFrame:
    """``scored`` with the chance to vote that observed turnout gives each score.

    ``labels`` has ``voter_id`` and ``voted`` (0 or 1). The chance never falls as the score rises
    (isotonic regression); it is linear between the scores of neighbouring labeled voters and
    constant beyond the lowest and the highest. Voters without a score get the mean of labeled
    voters without one, or of all labeled voters if there are none.
    """
    from pyspark.ml.regression import IsotonicRegression

    scored = scored.withColumn("__score", F.round(F.col(NORMALIZED_TURNOUT), SCORE_DECIMALS))
    labeled = scored.join(labels.select("voter_id", "voted"), "voter_id")
    points = materialize(labeled.groupBy("__score").agg(F.avg("voted").alias("label"), F.count("*").cast("double").alias("weight")))
    means = points.agg(
        F.try_divide(F.sum(F.when(F.col("__score").isNull(), F.col("label") * F.col("weight"))), F.sum(F.when(F.col("__score").isNull(), F.col("weight")))).alias("unscored"),
        F.try_divide(F.sum(F.col("label") * F.col("weight")), F.sum("weight")).alias("all"),
    ).first()
    without = means["all"] if means["unscored"] is None else means["unscored"]
    points = points.where("__score is not null")
    if points.isEmpty():
        return scored.withColumn(out_col, F.lit(without).cast("double")).drop("__score")
    fitted = IsotonicRegression(featuresCol="__score", labelCol="label", weightCol="weight", predictionCol="__p").fit(points)
    known = fitted.transform(scored.withColumn("__missing", F.col("__score").isNull()).fillna(0.0, ["__score"]))
    chance = F.when(F.col("__missing"), F.lit(without)).otherwise(F.col("__p"))
    return known.withColumn(out_col, chance).drop("__score", "__missing", "__p")


def elections_to_first_vote(cleaned: DataFrame, spec: VoterSpec) -> DataFrame:
    """Per registration year and number *n*: how many new registrants first vote in their *n*-th election.

    New registrants have a registration date that lies neither before the calendar nor after their
    first recorded election. ``at_risk`` counts those who reach an *n*-th election without a vote,
    ``voted`` those who then vote, and ``share_not_voted`` estimates the share that still hasn't
    voted (Kaplan-Meier), so those whose elections have run out count for as long as they were seen.
    """
    registered = parse_text_date(F.col(_q(spec.reg_col)), spec.date_format, spec.date_shape)
    is_new = (registered >= date_literal(spec.elections[0].date)) & (registered <= F.col(EFFECTIVE_REG_DATE))
    in_order = sorted(spec.elections)
    since = F.filter(
        F.array(*[F.struct(date_literal(e.date).alias("day"), F.col(_q(e.cleaned)).alias("vote")) for e in in_order]),
        lambda e: e["day"] >= F.col("registered"),
    )
    votes = F.transform(since, lambda e: F.coalesce(e["vote"], F.lit(0)))
    seen = cleaned.withColumn("registered", registered).where(is_new).select(F.year("registered").alias("reg_year"), votes.alias("votes"))
    # At most one row for each year and two elections.
    seen = seen.groupBy("reg_year", F.size("votes").alias("elections"), F.array_position("votes", F.lit(1)).cast("int").alias("first")).count()
    last = F.when(F.col("first") > 0, F.col("first")).otherwise(F.col("elections"))
    steps = seen.where("elections > 0").select("reg_year", "first", "count", F.explode(F.sequence(F.lit(1), last)).alias("n"))
    steps = steps.groupBy("reg_year", "n").agg(F.sum("count").alias("at_risk"), F.sum(F.when(F.col("first") == F.col("n"), F.col("count")).otherwise(0)).alias("voted"))
    so_far = Window.partitionBy("reg_year").orderBy("n")
    return steps.withColumn("share_not_voted", F.product(1 - F.col("voted") / F.col("at_risk")).over(so_far))
