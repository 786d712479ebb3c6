"""Keeping the current registration table up to date from the change feed read as a stream.

Tables, all under the job's folder:

* ``base``: the voter file as the stream started (written once), by hash bucket of ``voter_id``;
* ``changes``: every change seen so far, each ``change_id`` once, by the same buckets;
* ``current``: the rows of voters as of each micro-batch that changed them.

Each micro-batch appends its new changes to ``changes`` (an anti join on the touched buckets
makes a replayed batch add nothing). It then merges the changes of the voters it names with
:func:`civicscore.operators.registrations.apply_registration_changes` and adds their new rows to
``current`` as a part of its own; the rows of other voters are neither read nor written. Every
``WHOLE_EVERY`` batches a part holds the whole table, and readers need no part before it.

The result is a function of the changes seen, not of their arrival order, so a late change takes
its place by ``(changed_at, change_id)``. A restart (from the stream checkpoint) replaces the part
of a batch that was cut short and reaches the same table. Parts before the last whole one are
kept; deleting them is up to the owner of the storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicscore.operators.registrations import apply_registration_changes
from civicscore.plans.common import REGISTRATION_CHANGES, VOTER_FILE
from civicscore.session import job_path
from civicscore.sources.tables import stream_path, table_path

BUCKET = "voter_bucket"
DEFAULT_BUCKETS = 64
# Version of the table and checkpoint layout; a new layout starts from a new folder.
STATE_LAYOUT = "v2"
PART = "batch"
WHOLE = "is_whole"
HAS_ROW = "has_row"
#: A reader merges at most this many parts.
WHOLE_EVERY = 100


def voter_bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("voter_id")), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (a file or a folder), asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _write_base(voters: DataFrame, path: str, buckets: int) -> None:
    """Write the voter file by bucket; adaptive execution splits a bucket too large for one task."""
    voters.withColumn(BUCKET, voter_bucket(buckets)).hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(path)


def _write_part(rows: DataFrame, path: str, part: int, whole: bool) -> None:
    """Write the rows of one batch; what an earlier attempt at the same batch wrote is replaced."""
    rows = rows.withColumns({WHOLE: F.lit(whole), PART: F.lit(part).cast("long")})
    writer = rows.hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(WHOLE, PART).parquet(path)


def _log_schema(changes_schema) -> T.StructType:
    return T.StructType(list(changes_schema.fields) + [T.StructField(BUCKET, T.IntegerType())])


def _start_tables(spark: SparkSession, voters: DataFrame, changes_schema, out: str, buckets: int) -> None:
    """Write ``base``, an empty ``changes`` log and the initial ``current`` unless already there."""
    if not _exists(spark, out + "/changes/_SUCCESS"):
        empty = spark.createDataFrame([], _log_schema(changes_schema))
        empty.write.mode("overwrite").partitionBy(BUCKET).parquet(out + "/changes")
    if not _exists(spark, out + "/base/_SUCCESS"):
        _write_base(voters, out + "/base", buckets)
    if not _exists(spark, f"{out}/current/{WHOLE}=true/{PART}=0"):  # appears only when all its files are written
        base = spark.read.parquet(out + "/base").drop(BUCKET)
        _write_part(base.distinct().withColumn(HAS_ROW, F.lit(True)), out + "/current", 0, whole=True)


def _upsert_batch(spark: SparkSession, out: str, buckets: int, changes_schema):
    log_schema = _log_schema(changes_schema)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["change_id"]).withColumn(BUCKET, voter_bucket(buckets)).persist()
        try:
            # The touched buckets number at most ``buckets``.
            touched = [r[BUCKET] for r in batch.select(BUCKET).distinct().collect()]
            if not touched:
                return
            in_touched = F.col(BUCKET).isin(touched)
            logged = spark.read.schema(log_schema).parquet(out + "/changes").where(in_touched)
            new = batch.join(logged.select("change_id"), "change_id", "left_anti")
            new.select(*logged.columns).hint("rebalance", BUCKET).write.mode("append").partitionBy(BUCKET).parquet(
                out + "/changes"
            )

            part = batch_id + 1  # the voter file itself is part 0
            whole = part % WHOLE_EVERY == 0
            voters = batch.select("voter_id").distinct()
            base = spark.read.parquet(out + "/base")
            seen = spark.read.schema(log_schema).parquet(out + "/changes")
            if not whole:
                base, seen = (t.where(in_touched).join(voters, "voter_id", "left_semi") for t in (base, seen))
            merged = apply_registration_changes(base.drop(BUCKET), seen.drop(BUCKET)).withColumn(HAS_ROW, F.lit(True))
            if not whole:
                # A voter without any row left gets one that says so.
                merged = voters.join(merged, "voter_id", "left")
            _write_part(merged, out + "/current", part, whole)
        finally:
            batch.unpersist()

    return upsert


def stream_registration_upserts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, buckets: int = DEFAULT_BUCKETS, files_per_batch: int = 1000
) -> DataFrame:
    """Run the change-feed stream until it has caught up; return the current registration table.

    A micro-batch reads the buckets of the voters it names and writes the rows of these voters.
    """
    out = output_dir or job_path(spark, "stream_registration_upserts", source_dir, STATE_LAYOUT)
    voters = spark.read.parquet(table_path(source_dir, VOTER_FILE))
    changes_path = table_path(source_dir, REGISTRATION_CHANGES)
    schema = spark.read.parquet(changes_path).schema
    _start_tables(spark, voters, schema, out, buckets)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(stream_path(changes_path))
    query = (
        stream.writeStream.foreachBatch(_upsert_batch(spark, out, buckets, schema))
        .option("checkpointLocation", out + "/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_current(spark, out, voters.columns)


def read_current(spark: SparkSession, out: str, columns: list[str]) -> DataFrame:
    """The current registration table kept by the stream at ``out``."""
    parts = spark.read.parquet(out + "/current")
    last_whole = parts.where(F.col(WHOLE).cast("boolean")).agg(F.max(PART)).first()[0]
    parts = parts.where(F.col(PART) >= last_whole)
    newest = parts.groupBy("voter_id").agg(F.max(PART).alias(PART))
    return parts.join(newest, ["voter_id", PART]).where(HAS_ROW).select(*columns)
