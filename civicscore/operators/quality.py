"""Data-quality checks on the voter file before it is scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicscore.functions.dates import parse_text_date
from civicscore.functions.votes import is_missing
from civicscore.operators.history import effective_reg_date_expr
from civicscore.sources.voter_file import _q
from civicscore.spec import EFFECTIVE_REG_DATE, VoterSpec

# Party codes a voter file may carry, and the history codes it may write.
KNOWN_PARTIES = ("DEM", "REP", "UNA", "LIB", "GRE", "CST", "WFP")
KNOWN_VOTE_CODES = ("Y", "A", "N", "P")


def data_quality_report(voters: DataFrame, spec: VoterSpec, known_parties=KNOWN_PARTIES) -> DataFrame:
    """Per scoring column: rows, null cells, cells holding the missing marker, invalid cells.

    Invalid means: for the dates, text that does not parse; for the party, a code not
    in ``known_parties``; for elections, a code not in ``KNOWN_VOTE_CODES``. One
    global aggregate over the file (a single pass, no shuffle), then a tiny unpivot.
    """
    specs = [(spec.party_col, "party"), (spec.dob_col, "date"), (spec.reg_col, "date")]
    specs += [(c, "vote") for c in spec.election_codes]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, (name, kind) in enumerate(specs):
        c = F.col(_q(name)).cast("string")
        null_text = c == F.lit(spec.missing_text)
        if kind == "date":
            invalid = parse_text_date(c, spec.date_format, spec.date_shape).isNull()
        elif kind == "party":
            invalid = ~c.isin(list(known_parties))
        else:
            invalid = ~c.isin(list(KNOWN_VOTE_CODES))
        aggs += [
            F.count_if(c.isNull()).alias(f"__n{i}"),
            F.count_if(c.isNotNull() & null_text).alias(f"__t{i}"),
            F.count_if(c.isNotNull() & ~null_text & invalid).alias(f"__i{i}"),
        ]
    row = voters.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col("__rows").cast("bigint").alias("rows"),
                F.col(f"__n{i}").cast("bigint").alias("n_null"),
                F.col(f"__t{i}").cast("bigint").alias("n_null_text"),
                F.col(f"__i{i}").cast("bigint").alias("n_invalid"),
            )
            for i, (name, _) in enumerate(specs)
        ]
    )
    return row.select(F.explode(rows).alias("r")).select("r.*")


def registration_problem(spec: VoterSpec):
    """``'missing'``, ``'unparseable'`` or null (usable) for the registration date."""
    reg = F.col(_q(spec.reg_col))
    parsed = parse_text_date(reg, spec.date_format, spec.date_shape)
    return F.when(is_missing(reg, spec.missing_text), F.lit("missing")).when(parsed.isNull(), F.lit("unparseable"))


def split_unusable_registration(voters: DataFrame, spec: VoterSpec) -> tuple[DataFrame, DataFrame]:
    """Split the file into (quarantined rows with a ``reason``, clean rows unchanged)."""
    flagged = voters.withColumn("reason", registration_problem(spec))
    quarantined = flagged.where(F.col("reason").isNotNull())
    clean = flagged.where(F.col("reason").isNull()).drop("reason")
    return quarantined, clean


def unknown_vote_codes(voters: DataFrame, spec: VoterSpec) -> DataFrame:
    """Per election, each cell value outside the known codes (and the missing marker), with counts.

    One scan: the cells are unpivoted inside the scan's stage, filtered, and counted
    with a partial aggregate, so only unknown values reach the shuffle.
    """
    known = list(KNOWN_VOTE_CODES) + [spec.missing_text]
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("election"), F.col(_q(c)).cast("string").alias("cell_value"))
                for c in spec.election_codes
            ]
        )
    )
    long = voters.select(cells.alias("x")).select("x.*")
    unknown = long.where(F.col("cell_value").isNotNull() & ~F.col("cell_value").isin(known))
    return unknown.groupBy("election", "cell_value").agg(F.count(F.lit(1)).alias("n_rows"))


def history_before_registration(rows: DataFrame, spec: VoterSpec) -> DataFrame:
    """Rows whose first recorded election is strictly earlier than the parsed registration date."""
    reg = parse_text_date(F.col(_q(spec.reg_col)), spec.date_format, spec.date_shape)
    out = rows.select(
        F.col(_q(spec.id_col)),
        F.col(_q(spec.reg_col)),
        reg.alias("reg_parsed"),
        effective_reg_date_expr(spec).alias(EFFECTIVE_REG_DATE),
    )
    out = out.where(F.col("reg_parsed").isNotNull() & (F.col(EFFECTIVE_REG_DATE) < F.col("reg_parsed")))
    return out.withColumn("days_gap", F.datediff("reg_parsed", EFFECTIVE_REG_DATE).cast("int"))
