"""Operators on the long ballot-record feed (one row per ballot record as loaded).

The feed is the largest table, so every operator here is a grouped aggregate with
map-side combine or a broadcast of calendar-sized data; none uses a window over
voters or counties. Re-delivered records are exact copies sharing a ``record_id``:
aggregates built from max, min and distinct counts are immune to them, so most
operators never pay for a separate de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicscore.functions.dates import date_literal
from civicscore.functions.votes import is_missing
from civicscore.sources.voter_file import _q
from civicscore.spec import VoterSpec

COUNTED_STATUSES = ("ACCEPTED", "CURED")
ABSENTEE = "ABSENTEE"
LATE_AFTER_DAYS = 31

FEED_COLUMNS = (
    "record_id",
    "voter_id",
    "election_code",
    "county_code",
    "precinct",
    "vote_method",
    "ballot_status",
    "recorded_at",
    "source_file",
)


def counted_filter(status: str = "ballot_status") -> Column:
    """Filter predicate: the status is exactly a counted one (a bare ``IN``, pushed to the scan)."""
    return F.col(status).isin(list(COUNTED_STATUSES))


def is_counted(status: str = "ballot_status") -> Column:
    """Never null: the ballot status is exactly one of the counted statuses."""
    return F.coalesce(counted_filter(status), F.lit(False))


def election_day(spec: VoterSpec, code: str = "election_code") -> Column:
    """The calendar date of the record's election, null for a code outside the calendar.

    A literal map of the calendar: no join is needed.
    """
    pairs = []
    for e in spec.elections:
        pairs += [F.lit(e.code), date_literal(e.date)]
    return F.element_at(F.create_map(*pairs), F.col(code)) if pairs else F.lit(None).cast("date")


def dedupe_vote_history(feed: DataFrame) -> DataFrame:
    """One row per ``record_id``, all columns unchanged.

    Copies of a record are identical, so any copy may stand for it; the partial
    aggregate drops most copies before the shuffle by ``record_id``.
    """
    return feed.select(*FEED_COLUMNS).dropDuplicates(["record_id"])


def final_vote_record(feed: DataFrame) -> DataFrame:
    """The one record that stands for each voter and election.

    A counted record beats an uncounted one; then the latest ``recorded_at``; then the
    largest ``record_id``. One ``max`` over a struct in that order, so it is a single
    grouped aggregate whatever the number of records per voter.
    """
    pick = F.max(
        F.struct(
            is_counted().alias("counted"),
            F.col("recorded_at"),
            F.col("record_id"),
            F.col("ballot_status"),
            F.col("vote_method"),
        )
    ).alias("r")
    best = feed.groupBy("voter_id", "election_code").agg(pick)
    return best.select(
        "voter_id",
        "election_code",
        "r.record_id",
        "r.ballot_status",
        "r.vote_method",
        "r.recorded_at",
        "r.counted",
    )


def build_history_from_feed(feed: DataFrame, spec: VoterSpec) -> DataFrame:
    """Wide history: one row per voter with a counted record, one cell per calendar election.

    The cell is ``'A'`` when a counted record for the election was absentee, ``'Y'``
    for any other counted record, null otherwise.
    """
    counted = feed.where(counted_filter() & F.col("election_code").isin(list(spec.election_codes)))
    level = F.when(F.col("vote_method") == F.lit(ABSENTEE), F.lit(2)).otherwise(F.lit(1))
    aggs = [
        F.max(F.when(F.col("election_code") == F.lit(e.code), level)).alias(f"__e{i}")
        for i, e in enumerate(spec.elections)
    ]
    wide = counted.groupBy("voter_id").agg(*aggs)
    return wide.select(
        "voter_id",
        *[
            F.when(F.col(f"__e{i}") == 2, F.lit("A")).when(F.col(f"__e{i}") == 1, F.lit("Y")).alias(e.code)
            for i, e in enumerate(spec.elections)
        ],
    )


def voted_by_voter(feed: DataFrame, spec: VoterSpec) -> DataFrame:
    """Per voter with a counted record: one boolean per calendar election."""
    counted = feed.where(counted_filter())
    aggs = [
        F.bool_or(F.col("election_code") == F.lit(e.code)).alias(f"__h{i}") for i, e in enumerate(spec.elections)
    ]
    return counted.groupBy("voter_id").agg(*aggs)


def reconcile_history_with_file(voters: DataFrame, feed: DataFrame, spec: VoterSpec) -> DataFrame:
    """Voter-election pairs where the voter file and the feed disagree on whether the person voted.

    Both sides are first reduced to one row per voter, then joined on ``voter_id``;
    the result is unpivoted to pairs only after the join.
    """
    voted = [F.col(_q(c)).isin(list(spec.voted_values)) for c in spec.election_codes]
    file_side = voters.groupBy("voter_id").agg(
        *[F.coalesce(F.bool_or(v), F.lit(False)).alias(f"__f{i}") for i, v in enumerate(voted)]
    )
    feed_side = voted_by_voter(feed, spec)
    joined = file_side.join(feed_side, "voter_id", "left")
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(e.code).alias("election_code"),
                    F.col(f"__f{i}").alias("file_voted"),
                    F.coalesce(F.col(f"__h{i}"), F.lit(False)).alias("feed_voted"),
                )
                for i, e in enumerate(spec.elections)
            ]
        )
    )
    long = joined.select("voter_id", pairs.alias("p")).select("voter_id", "p.*")
    return long.where(F.col("file_voted") != F.col("feed_voted"))


def history_voters_missing_from_file(voters: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed voters absent from the voter file, with their record and election counts.

    The anti join runs first, on the four needed columns, so only the records of
    missing voters reach the aggregate; their distinct counts then work on a small set.
    """
    records = feed.select("voter_id", "record_id", "election_code", "recorded_at")
    missing = records.join(voters.select("voter_id"), "voter_id", "left_anti")
    return missing.groupBy("voter_id").agg(
        F.countDistinct("record_id").alias("n_records"),
        F.countDistinct("election_code").alias("n_elections"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def turnout_by_county_election(feed: DataFrame) -> DataFrame:
    """Per election and county: voters, absentee voters and records among counted records.

    Two plain aggregations instead of three distinct counts: first one row per
    (election, county, voter) with that voter's distinct records and whether one was
    absentee, then the per-county sums. Both levels combine map-side, and the first is
    keyed by voter, so a county holding a large share of the records is spread over
    many tasks.
    """
    counted = feed.where(counted_filter())
    absentee = F.col("vote_method") == F.lit(ABSENTEE)
    per_voter = counted.groupBy("election_code", "county_code", "voter_id").agg(
        F.countDistinct("record_id").alias("__records"),
        F.coalesce(F.bool_or(absentee), F.lit(False)).alias("__absentee"),
    )
    return per_voter.groupBy("election_code", "county_code").agg(
        F.count(F.lit(1)).alias("voters"),
        F.count_if(F.col("__absentee")).alias("absentee_voters"),
        F.sum("__records").cast("bigint").alias("records"),
    )


def late_history_records(feed: DataFrame, spec: VoterSpec, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Records loaded ``days`` or more after election day (midnight), with whole days late.

    Election day is midnight, so whole days late is the difference of calendar dates.
    """
    day = election_day(spec)
    record_date = F.to_date(F.col("recorded_at"))
    late = feed.where(day.isNotNull() & (record_date >= F.date_add(day, days)))
    late = late.select(
        "record_id",
        "voter_id",
        "election_code",
        "recorded_at",
        F.datediff(record_date, day).cast("int").alias("days_late"),
    )
    return late.dropDuplicates(["record_id"])


def early_vote_cumulative(feed: DataFrame, spec: VoterSpec) -> DataFrame:
    """Daily and running counts of counted records loaded up to each election day.

    The running sum is a window over the already aggregated (election, day) rows,
    whose number is bounded by the calendar.
    """
    day = election_day(spec)
    record_date = F.to_date(F.col("recorded_at"))
    early = feed.where(counted_filter() & day.isNotNull() & (record_date <= day))
    daily = early.groupBy("election_code", record_date.alias("record_date")).agg(
        F.countDistinct("record_id").alias("n_records")
    )
    running = Window.partitionBy("election_code").orderBy("record_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("cumulative_records", F.sum("n_records").over(running).cast("bigint"))


def multiple_counted_ballots(feed: DataFrame) -> DataFrame:
    """Voters with two or more distinct counted records in one election."""
    counted = feed.where(counted_filter())
    per_pair = counted.groupBy("voter_id", "election_code").agg(
        F.countDistinct("record_id").alias("n_counted"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
    )
    return per_pair.where(F.col("n_counted") >= 2)


def vote_method_mix_by_election(final_records: DataFrame) -> DataFrame:
    """Share of counted final records by voting method within each election."""
    counted = final_records.where(F.col("counted"))
    per_method = counted.groupBy("election_code", "vote_method").agg(F.count(F.lit(1)).alias("voters"))
    per_election = Window.partitionBy("election_code")
    return per_method.withColumn(
        "share", F.col("voters").cast("double") / F.sum("voters").over(per_election).cast("double")
    )


def approx_distinct_voters_by_county(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per county: exact row count and a HyperLogLog++ estimate of distinct voters.

    ``rsd`` is the sketch's relative standard deviation; 1% keeps estimates well
    inside 5% of the exact count.
    """
    return feed.groupBy("county_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("voter_id", rsd).alias("approx_voters"),
    )


def replace_history_cells(voters: DataFrame, history: DataFrame, spec: VoterSpec) -> DataFrame:
    """Replace every election cell of ``voters`` with the feed-built cell of the same voter.

    Voters without a counted record get null cells. ``history`` has one row per voter,
    so this is a left join that keeps the voter-file row count.
    """
    renamed = history.select("voter_id", *[F.col(_q(c)).alias(f"__h{i}") for i, c in enumerate(spec.election_codes)])
    joined = voters.drop(*spec.election_codes).join(renamed, "voter_id", "left")
    restored = [F.col(f"__h{i}").alias(c) for i, c in enumerate(spec.election_codes)]
    others = [F.col(_q(c)) for c in voters.columns if c not in spec.election_codes]
    return joined.select(*others, *restored)


def fill_history_gaps(voters: DataFrame, history: DataFrame, spec: VoterSpec) -> DataFrame:
    """Replace only the missing election cells of ``voters`` by the feed-built cells of the same voter.

    ``filled_cells`` counts the cells of a row that got a vote this way. Cells with any code, that for
    "did not vote" included, stay as they are. ``history`` has one row per voter.
    """
    codes = list(spec.election_codes)
    found = history.select(F.col("voter_id").alias("__voter"), *[F.col(_q(c)).alias(f"__h{i}") for i, c in enumerate(codes)])
    joined = voters.join(found, F.col(_q(spec.id_col)) == F.col("__voter"), "left")
    gap = {c: is_missing(F.col(_q(c)), spec.missing_text) for c in codes}
    cell = {c: F.when(gap[c], F.col(f"__h{i}")).otherwise(F.col(_q(c))).alias(c) for i, c in enumerate(codes)}
    filled = [F.when(gap[c] & F.col(f"__h{i}").isNotNull(), 1).otherwise(0) for i, c in enumerate(codes)]
    return joined.select(*[cell.get(c, F.col(_q(c))) for c in voters.columns], sum(filled, F.lit(0)).alias("filled_cells"))
