"""Where jobs keep their outputs and checkpoints, and how they write tables.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so written tables and checkpoints survive the loss of any
executor. A session without that setting gets an error that names it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_OUTPUT_ROOT = "civicscore"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the session (``spark.checkpoint.dir``), which has to be set."""
    sc = spark.sparkContext
    base = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors can reach")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base.rstrip("/") + "/rdd")
    return base.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for a job's tables: ``<shared>/civicscore/<parts>``."""
    return "/".join([shared_dir(spark), _OUTPUT_ROOT, *parts])


def source_key(source_dir: str) -> str:
    """A short stable name for a data directory, so outputs of different inputs never mix."""
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


def job_path(spark: SparkSession, job: str, source_dir: str, *parts: str) -> str:
    """The output folder of ``job`` run on ``source_dir``: stable across runs and restarts."""
    return output_path(spark, job, source_key(source_dir), *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder (for per-run intermediates)."""
    return output_path(spark, *parts, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage: write ``df`` as a Parquet table under the shared folder and read it back.

    Later passes read the compact columnar copy (with column pruning) instead of
    recomputing the shuffle that produced it, and a lost executor does not force a
    recomputation. Each call writes a new folder under ``<shared>/civicscore/tmp``, which is
    deleted when the application ends.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "tmp")
    df.write.parquet(path)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.parquet(path)


class Scratch:
    """Intermediate tables a job writes for itself and removes when it is done.

    Use as a context manager around a job whose result is written elsewhere: tables
    from :meth:`table` live in new folders under ``<shared>/civicscore/tmp`` and are
    deleted on exit. Only folders created here, in this run, are ever removed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def table(self, df: DataFrame) -> DataFrame:
        path = fresh_path(self.spark, "tmp")
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.paths:
            hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(conf).delete(hadoop_path, True)
        self.paths.clear()


def sibling(path: str) -> str:
    """A new, unused path next to ``path``, to write what shall replace it."""
    return f"{path.rstrip('/')}.new-{uuid.uuid4().hex}"


def replace_outputs(spark: SparkSession, written: dict[str, str]) -> None:
    """Put finished outputs in place: ``written`` maps each final path to the sibling that holds its content.

    An earlier output is renamed to ``<path>.replaced-<id>`` and kept, so readers can go back
    to it; deleting such folders is up to the owner of the storage.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    as_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for path, new in written.items():
        target = as_path(path.rstrip("/"))
        fs = target.getFileSystem(conf)
        if fs.exists(target) and not fs.rename(target, as_path(f"{path.rstrip('/')}.replaced-{uuid.uuid4().hex}")):
            raise OSError(f"can't set aside {path}")
        if not fs.rename(as_path(new), target):
            raise OSError(f"can't move {new} to {path}")


def write_tables(tables: dict[str, DataFrame]) -> None:
    """Write each table as Parquet to its path; earlier outputs are replaced only once all are written."""
    written = {path: sibling(path) for path in tables}
    for path, df in tables.items():
        df.write.parquet(written[path])
    replace_outputs(next(iter(tables.values())).sparkSession, written)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing any earlier output at ``path``; return the written table."""
    write_tables({path: df})
    return df.sparkSession.read.parquet(path)
