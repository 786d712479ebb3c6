"""Reading the wide voter file.

Production voter files are header-bearing delimited text exports; they are read with
a declared all-text schema so nothing is trimmed, re-typed or guessed. Parquet copies
are read as they are, with the scoring cells cast to text.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicscore.spec import VoterSpec


def read_voter_file(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    id_type: str | None = None,
    id_col: str = "voter_id",
    **csv_options,
) -> DataFrame:
    """Read a voter file from a path or glob.

    For ``fmt="csv"`` the header names the columns and every column is declared
    ``string``: empty fields become null, while quoted empty text and the text
    ``'null'`` stay text. ``id_type`` optionally casts the id column (for example
    ``"bigint"``).
    """
    if fmt == "csv":
        options = {"header": "true", "inferSchema": "false", "mode": "FAILFAST"}
        options["nullValue"] = "\u0001"  # the default also reads quoted empty text as null
        options.update({k: str(v) for k, v in csv_options.items()})
        header = spark.read.options(**options).csv(path).columns
        schema = T.StructType([T.StructField(name, T.StringType(), True) for name in header])
        df = spark.read.options(enforceSchema="false", **options).schema(schema).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    if id_type is not None:
        df = df.withColumn(id_col, F.col(id_col).cast(id_type))
    return df


def export_records(lines: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The records of delimited files given as lines (``file_name``, ``line_no``, ``line``), all as text.

    The first line of each file names its fields. Files are read by their distinct headers,
    so files may order their fields differently. With ``columns``, only these are taken: files may
    differ in any others, and one that lacks a named column fails the job.
    """
    headers = lines.where("line_no = 1").select("file_name", F.col("line").alias("header"))
    kinds = [r["header"] for r in headers.select("header").distinct().collect()]
    options = {"mode": "FAILFAST", "quote": '"', "escape": '"', "nullValue": "\u0001"}
    records = None
    for header in kinds:
        names = next(csv.reader([header]))
        missing = [c for c in columns or () if c not in names]
        if missing:
            file = headers.where(F.col("header") == header).first()["file_name"]
            raise KeyError(f"{file} lacks required column(s): {', '.join(missing)}")
        schema = ", ".join(f"{_q(name)} string" for name in names)
        own = lines.where("line_no > 1")
        if len(kinds) > 1:
            own = own.join(headers.where(F.col("header") == header), "file_name", "left_semi")
        part = own.select(F.from_csv("line", schema, options).alias("r"))
        part = part.select(*[F.col(f"r.{_q(c)}") for c in columns or names])
        records = part if records is None else records.unionByName(part)
    if records is None:
        raise ValueError("the export has no header line")
    return records


def check_voter_columns(df: DataFrame, spec: VoterSpec) -> None:
    """Fail, naming every absent column, unless all role and election columns exist."""
    have = set(df.columns)
    missing = [c for c in spec.scoring_columns if c not in have]
    if missing:
        raise KeyError(f"voter file lacks required column(s): {', '.join(missing)}")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def select_voter_columns(df: DataFrame, spec: VoterSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep the role columns and the elections (oldest first), plus ``keep``.

    Values are unchanged; all but the id column are read as text.
    """
    check_voter_columns(df, spec)
    cols = [F.col(_q(spec.id_col))]
    cols += [F.col(_q(c)).cast("string").alias(c) for c in spec.scoring_columns[1:]]
    cols += [F.col(_q(c)) for c in keep if c not in spec.scoring_columns]
    return df.select(*cols)
