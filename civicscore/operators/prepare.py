"""Preparing the voter file: project, filter parties, audit, find repeats, add birth year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicscore.functions.dates import year_of_birth_expr
from civicscore.sources.voter_file import _q, select_voter_columns
from civicscore.spec import YEAR_OF_BIRTH, VoterSpec

N_COPIES = "n_copies"


def party_kept(spec: VoterSpec):
    """Predicate: the party is exactly one of the listed parties (null for a null party).

    Case and white space count; a null party is never kept (a filter drops null). It is
    a bare ``IN`` so that it reaches the Parquet scan as a pushed filter. With no party
    list every row is kept.
    """
    parties = spec.party_filter
    if parties is None:
        return F.lit(True)
    return F.col(_q(spec.party_col)).isin(list(parties))


def filter_parties(df: DataFrame, spec: VoterSpec) -> DataFrame:
    """Keep rows whose party is listed; all columns unchanged, repeats kept.

    The ``IN`` predicate reaches the Parquet scan as a pushed filter.
    """
    if spec.party_filter is None:
        return df
    return df.where(party_kept(spec))


def with_year_of_birth(df: DataFrame, spec: VoterSpec) -> DataFrame:
    """Add ``year_of_birth``: the year of the birth date, or ``as_of`` year minus 18 when missing.

    A present birth date that does not parse fails the job unless ``spec.strict_dob`` is off.
    """
    expr = year_of_birth_expr(
        F.col(_q(spec.dob_col)),
        spec.date_format,
        spec.date_shape,
        spec.default_birth_year,
        strict=spec.strict_dob,
        missing_text=spec.missing_text,
    )
    return df.withColumn(YEAR_OF_BIRTH, expr)


def audit_row_counts(df: DataFrame, spec: VoterSpec) -> DataFrame:
    """One row: ``rows_in`` (all rows) and ``rows_kept`` (rows passing the party filter).

    A single global aggregate reading only the party column.
    """
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_in"),
        F.count_if(party_kept(spec)).cast("bigint").alias("rows_kept"),
    )


def check_rows_kept(counts: DataFrame, spec: VoterSpec) -> tuple[int, int]:
    """Run the audit and fail, naming the parties, when nothing is kept."""
    row = counts.first()
    rows_in, rows_kept = int(row["rows_in"]), int(row["rows_kept"])
    if rows_kept == 0:
        if spec.party_filter is None:
            raise ValueError("the voter file has no rows")
        raise ValueError(
            f"no voter-file row has party {', '.join(spec.party_filter)} in column {spec.party_col}"
        )
    return rows_in, rows_kept


def find_duplicates(df: DataFrame, spec: VoterSpec, keys: list[str] | None = None) -> DataFrame:
    """Groups of rows equal in ``keys`` (default: all scoring columns), with ``n_copies`` > 1.

    Grouping treats null as equal to null. Partial aggregation collapses a heavily
    repeated row before the shuffle.
    """
    keys = list(keys or spec.scoring_columns)
    return (
        df.groupBy(*[F.col(_q(k)) for k in keys])
        .agg(F.count(F.lit(1)).alias(N_COPIES))
        .where(F.col(N_COPIES) > 1)
    )


def find_duplicate_voter_ids(df: DataFrame, spec: VoterSpec) -> DataFrame:
    """Voter ids on two or more rows: ``n_rows`` and ``n_distinct_rows``.

    Two partial aggregations: distinct rows first, then per id, so one id holding many
    rows never sends them all through one task.
    """
    distinct_rows = df.groupBy(*[F.col(_q(k)) for k in spec.scoring_columns]).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return (
        distinct_rows.groupBy(_q(spec.id_col))
        .agg(
            F.sum("_copies").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
        )
        .where(F.col("n_rows") > 1)
    )


def check_no_duplicates(df: DataFrame, spec: VoterSpec) -> None:
    """Fail when two rows agree in every scoring column."""
    sample = find_duplicates(df, spec).limit(1).collect()
    if sample:
        raise RuntimeError(
            "the voter file repeats rows in every scoring column, e.g. voter "
            f"{sample[0][spec.id_col]!r} ({sample[0][N_COPIES]} copies); fix the file or score "
            "with repeats counted once"
        )


def distinct_voter_rows(df: DataFrame, spec: VoterSpec, keep_min: tuple[str, ...] = ()) -> DataFrame:
    """Rows equal in all scoring columns taken once, with their ``n_copies``.

    ``keep_min`` columns (outside the scoring columns) carry their smallest value over
    the copies, such as the county a repeated row stands for.
    """
    aggs = [F.count(F.lit(1)).alias(N_COPIES)]
    aggs += [F.min(_q(c)).alias(c) for c in keep_min]
    return df.groupBy(*[F.col(_q(k)) for k in spec.scoring_columns]).agg(*aggs)


def prepare_voters(df: DataFrame, spec: VoterSpec, validate: bool = True) -> DataFrame:
    """Project to role and election columns, filter parties, check, add ``year_of_birth``.

    With ``validate`` the row counts and the repeat check run now (two Spark jobs):
    an empty kept set raises ``ValueError`` and repeated kept rows raise
    ``RuntimeError``. The returned frame is lazy.
    """
    projected = select_voter_columns(df, spec)
    if validate:
        check_rows_kept(audit_row_counts(projected, spec), spec)
    kept = filter_parties(projected, spec)
    if validate:
        check_no_duplicates(kept, spec)
    return with_year_of_birth(kept, spec)
