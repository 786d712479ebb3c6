"""Locate and read the Parquet tables of a data directory.

A data directory holds one Parquet table per name (``voter_file.parquet``,
``vote_history.parquet`` ...). Paths may be local, HDFS or object-store URIs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return source_dir.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(source_dir, name))


def stream_path(path: str) -> str:
    """A path a file stream source accepts for ``path``, whether it is a file or a folder.

    The stream source needs a folder or a glob; bracketing the last character turns a
    single-file table into a glob that matches exactly that table.
    """
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"
