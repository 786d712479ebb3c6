"""Merging the registration change feed into the voter file.

Changes are applied per voter in order of ``(changed_at, change_id)``:

* ``REMOVE`` deletes every row of the voter;
* ``UPDATE`` overwrites, on every row of the voter, each column the change carries
  (null means "not changed"); it does nothing when the voter has no row;
* ``NEW`` acts as an update when the voter has rows, and otherwise creates one row
  holding the voter id and the change's values.

Folding that sequence per voter needs no sort. Only the last ``REMOVE`` and the
first ``NEW`` after it matter, and each column ends up with its last non-null value
since the row was created. So the merge is computed from grouped aggregates
(``max``/``min`` over ``(changed_at, change_id)`` structs), which combine map-side:
a voter with a huge number of changes costs no more than any other, and replayed
copies of a change (same ``change_id``) change no max or min. The result:

* a voter with no ``REMOVE`` who has rows keeps them, each changed column set to the
  last non-null value over all their changes;
* otherwise, if a ``NEW`` follows the last ``REMOVE`` (or there is a ``NEW`` and the
  voter had no row), one created row holds, per changed column, the last non-null
  value at or after that ``NEW``;
* otherwise the voter has no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicscore.operators.versions import registration_versions
from civicscore.session import materialize

CHANGE_COLUMNS = ("party", "dob", "reg_date", "county_code", "precinct", "status", "res_address")
NEW, UPDATE, REMOVE = "NEW", "UPDATE", "REMOVE"


def _order_key() -> Column:
    return F.struct(F.col("changed_at").alias("at"), F.col("change_id").alias("id"))


def voter_change_summary(changes: DataFrame, change_columns=CHANGE_COLUMNS) -> DataFrame:
    """Per voter: the last REMOVE, the first NEW after it, and each column's last non-null value.

    Two grouped aggregates; the second only reads NEW changes.
    """
    key = _order_key()
    last_values = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(key.alias("k"), F.col(c).alias("v")))).alias("__last_" + c)
        for c in change_columns
    ]
    summary = changes.groupBy("voter_id").agg(
        F.max(F.when(F.col("change_type") == F.lit(REMOVE), key)).alias("last_remove"),
        F.count(F.lit(1)).alias("__n_changes"),
        *last_values,
    )
    news = changes.where(F.col("change_type") == F.lit(NEW)).select("voter_id", key.alias("k"))
    first_new = (
        news.join(summary.select("voter_id", "last_remove"), "voter_id")
        .where(F.col("last_remove").isNull() | (F.col("k") > F.col("last_remove")))
        .groupBy("voter_id")
        .agg(F.min("k").alias("first_new"))
    )
    return summary.join(first_new, "voter_id", "left")


def apply_registration_changes(
    voters: DataFrame, changes: DataFrame, change_columns=CHANGE_COLUMNS
) -> DataFrame:
    """The current registration table: ``voters`` with the change feed merged in.

    Output has the columns of ``voters``; exact repeated rows appear once. The order
    of the feed does not matter.
    """
    summary = voter_change_summary(changes, change_columns)
    columns = voters.columns
    file_ids = voters.select("voter_id").distinct().withColumn("__in_file", F.lit(True))

    # Rows already in the file: kept unless removed, changed columns overwritten.
    updated = voters.join(summary, "voter_id", "left").where(F.col("last_remove").isNull())
    updated = updated.select(
        *[
            F.coalesce(F.col("__last_" + c + ".v"), F.col(c)).alias(c) if c in change_columns else F.col(c)
            for c in columns
        ]
    )

    # Rows created by a NEW: after the last REMOVE, or for a voter the file never had.
    created = (
        summary.where(F.col("first_new").isNotNull())
        .join(file_ids, "voter_id", "left")
        .where(F.col("last_remove").isNotNull() | F.col("__in_file").isNull())
    )
    types = dict(voters.dtypes)
    created = created.select(
        *[
            F.col("voter_id")
            if c == "voter_id"
            else F.when(F.col("__last_" + c + ".k") >= F.col("first_new"), F.col("__last_" + c + ".v"))
            .cast(types[c])
            .alias(c)
            if c in change_columns
            else F.lit(None).cast(types[c]).alias(c)
            for c in columns
        ]
    )
    return updated.unionByName(created).distinct()


def first_party(df: DataFrame, out: str) -> DataFrame:
    """Per voter: the smallest non-null party among their rows, null if all are null."""
    return df.groupBy("voter_id").agg(F.min("party").alias(out))


def party_switchers(voters: DataFrame, current: DataFrame) -> DataFrame:
    """Voters present in both tables whose party differs, null counting as a value."""
    old = first_party(voters, "old_party")
    new = first_party(current, "new_party")
    return old.join(new, "voter_id").where(~F.col("old_party").eqNullSafe(F.col("new_party")))


def new_registrations_by_month(changes: DataFrame) -> DataFrame:
    """Distinct voters with a NEW change per calendar month of ``changed_at`` and county."""
    news = changes.where(F.col("change_type") == F.lit(NEW))
    month = F.trunc(F.to_date(F.col("changed_at")), "month").alias("month")
    return news.groupBy(month, F.col("county_code")).agg(F.countDistinct("voter_id").alias("new_voters"))


def registration_history_scd2(
    voters: DataFrame, changes: DataFrame, change_columns=CHANGE_COLUMNS, partitions: int | None = None
) -> DataFrame:
    """Dated versions of each registration: the columns of ``voters``, ``valid_from``, ``valid_to``, ``is_current``.

    Every distinct file row begins a line of versions with ``valid_from`` null. Changes apply under the
    same rules as in :func:`apply_registration_changes`. A version ends when a change alters the row or
    removes it; there is none while the voter has no row, none without a difference, and none of
    zero length: of changes at the same instant only the outcome counts.
    """
    base = materialize(voters.distinct().withColumn("line", F.xxhash64(*voters.columns)))
    columns = [c for c in change_columns if c in voters.columns]
    main = base.groupBy("voter_id").agg(F.min("line").alias("main"))
    lines = base.select("voter_id", "line").join(main, "voter_id")
    no_line = F.lit(0).cast("bigint")
    later = changes.dropDuplicates(["change_id"]).join(lines, "voter_id", "left")
    later = later.select("voter_id", F.coalesce("line", no_line).alias("line"), F.col("line").isNotNull().alias("has_row"), "changed_at", "change_id", "change_type", *columns)
    none = lambda c: F.lit(None).cast(changes.schema[c].dataType).alias(c)
    first = base.select("voter_id", "line", F.lit(True).alias("has_row"), none("changed_at"), none("change_id"), F.lit(NEW).alias("change_type"), *columns)
    versions = registration_versions(first.unionByName(later), columns, partitions)

    # The voter's rows end together; a row created after that belongs to one line only.
    versions = versions.join(main, "voter_id", "left").where("n_removes = 0 or main is null or line = main")
    fixed = [c for c in voters.columns if c not in columns and c != "voter_id"]
    rest = base.select("voter_id", "line", *[F.col(c).alias("__" + c) for c in fixed])
    versions = versions.join(rest, ["voter_id", "line"], "left")
    value = lambda c: F.when(F.col("n_removes") == 0, F.col("__" + c)).alias(c) if c in fixed else F.col(c).cast(voters.schema[c].dataType).alias(c)
    return versions.select(*[value(c) for c in voters.columns], "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))
