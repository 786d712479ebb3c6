"""Reports on scored voters: county rankings, cohort summaries, turnout breakdowns, calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicscore.sources.voter_file import _q
from civicscore.spec import EFFECTIVE_REG_DATE, NORMALIZED_TURNOUT, WEIGHTED_TURNOUT, YEAR_OF_BIRTH, VoterSpec

QUANTILE_ACCURACY = 10_000
#: A (county, score) value that at least one in so many scored voters have is common, so at most this many are.
MAX_COMMON_SCORES = 1_000


def _election_counts(df: DataFrame, spec: VoterSpec, group_cols: list) -> DataFrame:
    """Per group and election: eligible (non-null cleaned) and voted (cleaned = 1).

    One grouped aggregate with two counters per election, then an unpivot of the
    small result: the voters are never exploded to one row per election.
    """
    aggs = []
    for i, e in enumerate(spec.elections):
        c = F.col(_q(e.cleaned))
        aggs += [F.count(c).alias(f"__n{i}"), F.coalesce(F.sum(c), F.lit(0)).alias(f"__v{i}")]
    grouped = df.groupBy(*group_cols).agg(*aggs)
    keys = [_q(c) for c in grouped.columns if not c.startswith("__")]
    structs = F.array(
        *[
            F.struct(
                F.lit(e.code).alias("election"),
                F.col(f"__n{i}").cast("bigint").alias("eligible"),
                F.col(f"__v{i}").cast("bigint").alias("voted"),
            )
            for i, e in enumerate(spec.elections)
        ]
    )
    long = grouped.select(*keys, F.explode(structs).alias("x")).select(*keys, "x.*")
    rate = F.try_divide(F.col("voted").cast("double"), F.col("eligible").cast("double"))
    return long.withColumn("turnout_rate", rate)


def turnout_by_birth_decade(cleaned: DataFrame, spec: VoterSpec) -> DataFrame:
    """Eligible, voted and turnout rate per birth decade (e.g. 1980) and election."""
    decade = (F.floor(F.col(YEAR_OF_BIRTH) / 10) * 10).cast("int").alias("birth_decade")
    return _election_counts(cleaned, spec, [decade])


def election_weights_by_party(cleaned: DataFrame, spec: VoterSpec) -> DataFrame:
    """Eligible, voted and turnout rate per election and raw party value (null its own group)."""
    out = _election_counts(cleaned, spec, [F.col(_q(spec.party_col)).alias("party")])
    return out.select("election", "party", "eligible", "voted", "turnout_rate")


def suspect_elections(cleaned: DataFrame, spec: VoterSpec, county_col: str = "county_code") -> DataFrame:
    """Elections with zero or full turnout among eligible rows, per county and (``overall``) in all rows."""
    counties = _election_counts(cleaned, spec, [F.col(_q(county_col))]).drop("turnout_rate")
    everywhere = counties.groupBy("election").agg(F.sum("eligible").alias("eligible"), F.sum("voted").alias("voted"))
    everywhere = everywhere.withColumn(county_col, F.lit(None).cast("string")).withColumn("overall", F.lit(True))
    both = counties.withColumn("overall", F.lit(False)).unionByName(everywhere)
    problem = F.when(F.col("voted") == 0, "zero").when(F.col("voted") == F.col("eligible"), "full")
    both = both.where("eligible > 0").withColumn("problem", problem).where("problem is not null")
    return both.select("election", county_col, "eligible", "voted", "problem", "overall")


def top_counties_by_score(scored: DataFrame, n: int = 10, county_col: str = "county_code") -> DataFrame:
    """The ``n`` counties with the highest mean score, ranked 1..n (ties by county code).

    Counties are aggregated first; ``orderBy().limit()`` becomes a top-k that keeps
    only ``n`` rows per partition, whatever the number of counties.
    """
    per_county = scored.groupBy(county_col).agg(
        F.count(F.lit(1)).alias("voters"),
        F.count(NORMALIZED_TURNOUT).alias("scored"),
        F.avg(NORMALIZED_TURNOUT).alias("mean_score"),
    )
    top = per_county.where(F.col("scored") > 0).orderBy(F.desc("mean_score"), F.asc(county_col)).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("mean_score"), F.asc(county_col))).cast("int")
    )
    return ranked.select("rank", county_col, "voters", "scored", "mean_score")


def score_rank_within_county(
    scored: DataFrame, county_col: str = "county_code", partitions: int | None = None
) -> DataFrame:
    """Each row's percent rank of ``normalized_turnout`` within its county.

    rank = (scores strictly smaller) / (scored rows - 1), 0.0 for a county with one
    scored row, null for a null score. Rows are first reduced to distinct
    (county, score) values with their counts. Those are range-partitioned on
    (county, score) into ``partitions`` slices (default: the session's shuffle
    partitions) and written once, so a slice is a fixed, contiguous run of values and
    a county holding most voters spreads over many slices. Within a slice a window
    per (slice, county) gives the local count of smaller scores; the counts of the
    county's earlier slices come from a table of slice totals with at most
    ``slices + counties`` rows. The ranks are joined back on (county, score); rows without
    a score take no part in that join.
    """
    from civicscore.session import materialize

    spark = scored.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = (
        scored.where(F.col(NORMALIZED_TURNOUT).isNotNull())
        .groupBy(county_col, NORMALIZED_TURNOUT)
        .agg(F.count(F.lit(1)).alias("__c"))
        .repartitionByRange(parts, county_col, NORMALIZED_TURNOUT)
        .withColumn("__slice", F.spark_partition_id())
    )
    # The slice ids must not change if a lost task is recomputed: write them once.
    values = materialize(values)
    n_scored = values.agg(F.sum("__c")).first()[0] or 0
    in_slice = Window.partitionBy("__slice", county_col).orderBy(NORMALIZED_TURNOUT)
    values = values.withColumn(
        "__local", F.coalesce(F.sum("__c").over(in_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    # A slice holds a contiguous run of (county, score), so (slice, county) pairs
    # number at most slices + counties; whether to broadcast them is decided by their size.
    totals = values.groupBy("__slice", county_col).agg(F.sum("__c").alias("__slice_n"))
    earlier = Window.partitionBy(county_col).orderBy("__slice")
    offsets = totals.select(
        "__slice",
        county_col,
        F.coalesce(F.sum("__slice_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "__offset"
        ),
        F.sum("__slice_n").over(Window.partitionBy(county_col)).alias("__n"),
    )
    values = values.join(offsets, ["__slice", county_col])
    smaller = F.col("__offset") + F.col("__local")
    rank = F.when(F.col("__n") == 1, F.lit(0.0)).otherwise(
        smaller.cast("double") / (F.col("__n") - 1).cast("double")
    )
    values = values.select(county_col, NORMALIZED_TURNOUT, "__c", rank.alias("county_percent_rank"))
    # Common values are broadcast, so their voters don't meet in one task; only other voters are shuffled.
    key = [county_col, NORMALIZED_TURNOUT]
    common = values.where(F.col("__c") * MAX_COMMON_SCORES >= n_scored).drop("__c")
    found = scored.join(F.broadcast(common), key, "left")
    is_rare = F.col(NORMALIZED_TURNOUT).isNotNull() & F.col("county_percent_rank").isNull()
    rare = found.where(is_rare).drop("county_percent_rank").join(values.drop("__c"), key, "left")
    return found.where(~is_rare).unionByName(rare)


def approx_score_quantiles(scored: DataFrame, cohort_col: str = EFFECTIVE_REG_DATE) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the score per cohort.

    ``percentile_approx`` keeps a bounded sketch per cohort and merges sketches
    across tasks; its rank error is at most 1/10,000 of the cohort size.
    """
    q = F.percentile_approx(NORMALIZED_TURNOUT, [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    out = scored.groupBy(cohort_col).agg(F.count(NORMALIZED_TURNOUT).alias("n_scored"), q.alias("__q"))
    return out.select(
        cohort_col,
        "n_scored",
        F.col("__q")[0].alias("q10"),
        F.col("__q")[1].alias("q50"),
        F.col("__q")[2].alias("q90"),
    )


def cohort_summary(scored: DataFrame, unusable_reg, cohort_col: str = EFFECTIVE_REG_DATE) -> DataFrame:
    """Per cohort: voters, maximum, mean score, scores of exactly 1.0, null scores, unusable registrations."""
    score = F.col(NORMALIZED_TURNOUT)
    return scored.groupBy(cohort_col).agg(
        F.count(F.lit(1)).alias("voters"),
        F.max(WEIGHTED_TURNOUT).alias("cohort_max"),
        F.avg(score).alias("mean_score"),
        F.count_if(score == F.lit(1.0)).alias("n_score_one"),
        F.count_if(score.isNull()).alias("n_null_score"),
        F.count_if(unusable_reg).alias("n_unusable_reg"),
    )


def score_deciles_vs_outcome(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Per score decile (0-9): labeled voters, how many voted, and their turnout rate."""
    decile = F.least(F.lit(9), F.floor(F.col(NORMALIZED_TURNOUT) * 10)).cast("int").alias("score_decile")
    labeled = scored.where(F.col(NORMALIZED_TURNOUT).isNotNull()).join(
        labels.select("voter_id", "voted"), "voter_id"
    )
    out = labeled.groupBy(decile).agg(
        F.count(F.lit(1)).alias("voters"), F.sum("voted").cast("bigint").alias("voted")
    )
    return out.withColumn("turnout_rate", F.col("voted").cast("double") / F.col("voters").cast("double"))


def county_party_rollup(voters: DataFrame, voted_values=("Y", "A"), election: str = "g2022") -> DataFrame:
    """Distinct rows and voters in ``election`` by county and party, with subtotals and a total.

    ``grouping_level`` tells a null party group ('county_party') from a county subtotal
    ('county'). The rollup aggregates with map-side combine.
    """
    distinct = voters.distinct()
    voted = F.coalesce(F.col(_q(election)).isin(list(voted_values)), F.lit(False))
    rolled = distinct.rollup("county_code", "party").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(voted).alias("n_voted_" + election),
        F.grouping_id().alias("__gid"),
    )
    level = (
        F.when(F.col("__gid") == 0, F.lit("county_party"))
        .when(F.col("__gid") == 1, F.lit("county"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(
        level.alias("grouping_level"), "county_code", "party", "n_rows", "n_voted_" + election
    )


def score_auc(labeled: DataFrame, score_cols: list[str], label_col: str = "voted") -> DataFrame:
    """Per score column: labeled rows, how many voted, and the area under the ROC curve.

    ``labeled`` holds one row per scored voter with its 0/1 outcome; a null score is read
    as 0 (no evidence of turnout). Voters with equal scores and outcome are counted first;
    Spark ML's evaluator then computes the exact curve (no binning) from the weighted
    distinct scores, which it sorts across tasks.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from civicscore.session import materialize

    spark = labeled.sparkSession
    # Each curve is one pass; read them from one written copy, not the whole lineage.
    counted = materialize(labeled.groupBy(*[_q(c) for c in score_cols], _q(label_col)).agg(F.count(F.lit(1)).alias("__n")))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="__score", labelCol="__label", weightCol="__weight", metricName="areaUnderROC", numBins=0
    )
    totals = counted.agg(F.sum("__n").alias("n"), F.sum(F.col(_q(label_col)) * F.col("__n")).alias("v")).first()
    rows = []
    for c in score_cols:
        score = F.coalesce(F.col(_q(c)).cast("double"), F.lit(0.0))
        frame = counted.groupBy(score.alias("__score"), F.col(_q(label_col)).cast("double").alias("__label")).agg(
            F.sum("__n").cast("double").alias("__weight")
        )
        rows.append((c, int(totals["n"] or 0), int(totals["v"] or 0), float(evaluator.evaluate(frame))))
    return spark.createDataFrame(rows, "score string, voters bigint, voted bigint, auc double")
