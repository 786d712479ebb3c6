"""Versions of rows that a sequence of events creates, alters and removes.

Events of a line (a registration) are ordered in time. ``NEW`` creates its row unless there is
one, ``REMOVE`` ends it, and each event replaces the values it carries as long as the row exists.

A window per line would send all events of a line to one task. So events are dealt to slices of
the order (voter, line, time), windows run within a slice, and what a line carries from one slice
into the next comes from a small table: only lines at the edges of slices are in it, at most two
a slice. Events of one instant lie in one slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicscore.session import materialize

LINE = ["voter_id", "line"]
IN_TIME = ["changed_at", "change_id"]
_START, _END = Window.unboundedPreceding, Window.unboundedFollowing


def _within_slices(events: DataFrame, columns: list[str]) -> DataFrame:
    """The state after each event as far as its slice tells.

    ``removes`` counts REMOVE events, ``exists`` says whether a row was created since the last one.
    ``any_<c>`` is the last value since then, ``own_<c>`` the last one while the row existed.
    """
    so_far = Window.partitionBy("_slice", *LINE).orderBy(*IN_TIME).rowsBetween(_START, 0)
    since = Window.partitionBy("_slice", *LINE, "removes").orderBy(*IN_TIME).rowsBetween(_START, 0)
    is_kind = lambda kind: F.col("change_type") == kind
    events = events.withColumn("removes", F.count_if(is_kind("REMOVE")).over(so_far)).withColumn("exists", F.max(is_kind("NEW")).over(since))
    values = {f"any_{c}": F.last(c, True).over(since) for c in columns}
    values |= {f"own_{c}": F.last(F.when(F.col("exists"), F.col(c)), True).over(since) for c in columns}
    return events.withColumns(values).drop("change_type", *columns)


def _carried(sliced: DataFrame, edges: DataFrame, columns: list[str]) -> DataFrame:
    """What lines at the edges of slices bring into a slice: ``before``, their state at its start."""
    ends = _within_slices(sliced.join(F.broadcast(edges), LINE, "left_semi"), columns)
    state = [c for c in ends.columns if c not in ("_slice", "has_row", *LINE, *IN_TIME)]
    ends = ends.groupBy("_slice", *LINE).agg(F.max_by(F.struct(*state), F.struct(*IN_TIME)).alias("s")).select("_slice", *LINE, "s.*")
    slices = Window.partitionBy(*LINE).orderBy("_slice")
    ends = ends.withColumn("removed", F.sum("removes").over(slices.rowsBetween(_START, 0)))
    since = Window.partitionBy(*LINE, "removed").orderBy("_slice")
    ends = ends.withColumn("existed", F.max("exists").over(since.rowsBetween(_START, -1)))
    value = lambda c: F.last(F.when(F.col("existed"), F.col(f"any_{c}")).otherwise(F.col(f"own_{c}")), True).over(since.rowsBetween(_START, 0))
    exists = F.max("exists").over(since.rowsBetween(_START, 0))
    ends = ends.select("_slice", *LINE, F.struct("removed", exists.alias("exists"), *[value(c).alias(c) for c in columns]).alias("after"))
    return ends.select("_slice", *LINE, F.lag("after").over(slices).alias("before"))


def registration_versions(events: DataFrame, columns: list[str], partitions: int | None = None) -> DataFrame:
    """The versions of each line's row: its values, ``valid_from``, ``valid_to`` and ``n_removes`` before it.

    ``events`` holds ``voter_id``, ``line``, ``has_row`` (whether the line begins with a row), ``changed_at``, ``change_id``, ``change_type`` and the value
    ``columns``, where null means "not changed". ``partitions`` is the number of slices.
    """
    slices = partitions or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = events.repartitionByRange(slices, *LINE, "changed_at").withColumn("_slice", F.spark_partition_id())
    sliced = materialize(sliced)
    line = F.struct(*LINE)
    edges = sliced.groupBy("_slice").agg(F.array(F.min(line), F.max(line)).alias("lines"))
    edges = materialize(edges.select(F.explode("lines").alias("l")).select("l.*").distinct())

    states = _within_slices(sliced, columns).join(F.broadcast(_carried(sliced, edges, columns)), ["_slice", *LINE], "left")
    goes_on = (F.col("removes") == 0) & F.coalesce("before.exists", F.lit(False))
    value = lambda c: F.when(goes_on, F.coalesce(f"any_{c}", f"before.{c}")).otherwise(F.col(f"own_{c}")).alias(c)
    removed_before = F.coalesce("before.removed", F.lit(0))
    n_removes = removed_before + F.col("removes")
    # A row that is removed and created anew at one instant loses what only the first row had.
    is_first = lambda n: ((n == 0) & F.col("has_row")).alias("is_first")
    row = F.when(F.col("exists") | goes_on, F.struct(*map(value, columns), is_first(n_removes)))
    row_before = F.when(F.col("before.exists"), F.struct(*[F.col(f"before.{c}").alias(c) for c in columns], is_first(removed_before)))
    states = states.select("_slice", *LINE, *IN_TIME, n_removes.alias("n_removes"), row.alias("row"), row_before.alias("row_before"))

    in_time = Window.partitionBy("_slice", *LINE).orderBy(*IN_TIME)
    instant = F.struct("changed_at")
    last_of_instant = states.withColumn("more", F.lead(instant).over(in_time).eqNullSafe(instant)).where("not more")
    previous = F.coalesce(F.lag(F.struct("row")).over(in_time), F.struct(F.col("row_before").alias("row")))
    altered = materialize(last_of_instant.withColumn("previous", previous).where("not (row <=> previous.row)").drop("previous", "row_before", "more"))

    starts = altered.join(F.broadcast(edges), LINE, "left_semi").groupBy("_slice", *LINE).agg(F.min("changed_at").alias("start"))
    # A line at an edge may have slices without an altered row; those after it still end its last version.
    following = F.min("start").over(Window.partitionBy(*LINE).orderBy("_slice").rowsBetween(1, _END))
    starts = starts.select("_slice", *LINE, following.alias("later"))
    ended = F.coalesce(F.lead("changed_at").over(in_time), F.col("later"))
    versions = altered.join(F.broadcast(starts), ["_slice", *LINE], "left").withColumn("valid_to", ended).where("row is not null")
    return versions.select(*LINE, "row.*", F.col("changed_at").alias("valid_from"), "valid_to", "n_removes").drop("is_first")
