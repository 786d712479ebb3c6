"""Structured Streaming over the ballot-record feed.

Both jobs read ``vote_history`` as a file stream (one micro-batch per file, in file
order) and keep their progress in a checkpoint under the session's shared folder,
so a restarted job resumes where it stopped: nothing is lost and nothing is counted
twice. Re-delivered records can arrive arbitrarily far apart, so de-duplication
state has no watermark; it lives in the state store (RocksDB when the session sets
no provider), partitioned by key across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicscore.operators.feed import FEED_COLUMNS, LATE_AFTER_DAYS, counted_filter, election_day
from civicscore.plans.common import VOTE_HISTORY, voter_spec
from civicscore.session import job_path
from civicscore.sources.tables import stream_path, table_path
from civicscore.spec import VoterSpec

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Version of the table and checkpoint layout; a new layout starts from a new folder.
STATE_LAYOUT = "v1"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state on disk (RocksDB) unless the session chose a provider."""
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def read_feed_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """The ballot-record feed as a stream, with the batch table's schema declared."""
    path = table_path(source_dir, VOTE_HISTORY)
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(stream_path(path))
        .select(*FEED_COLUMNS)
    )


def on_time(spec: VoterSpec, days: int = LATE_AFTER_DAYS):
    """Recorded before midnight starting day ``days`` after election day (calendar codes only)."""
    day = election_day(spec)
    return day.isNotNull() & (F.to_date(F.col("recorded_at")) < F.date_add(day, days))


def start_caught_up(query_builder, checkpoint: str):
    """Start a query on everything available now; it stops once it has processed it."""
    return query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def run_until_caught_up(query_builder, checkpoint: str):
    """Start a query on everything available now and wait until it has processed it."""
    query = start_caught_up(query_builder, checkpoint)
    query.awaitTermination()
    return query


def land_deduplicated_feed(stream: DataFrame, table: str, checkpoint: str):
    """Append each record once to the Parquet table at ``table``.

    ``dropDuplicates`` keeps every seen ``record_id`` in the state store; the file sink
    commits each micro-batch exactly once through its own log.
    """
    writer = stream.dropDuplicates(["record_id"]).writeStream.format("parquet").option("path", table)
    return run_until_caught_up(writer.outputMode("append"), checkpoint)


def stream_vote_history_dedup(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Land the feed without re-delivered records; returns the landed table."""
    use_rocksdb_state(spark)
    out = output_dir or job_path(spark, "stream_vote_history_dedup", source_dir, STATE_LAYOUT)
    land_deduplicated_feed(read_feed_stream(spark, source_dir), out + "/records", out + "/checkpoint")
    return spark.read.parquet(out + "/records").select(*FEED_COLUMNS)


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def stream_turnout_counts(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Counted, on-time ballots per election and county, from the feed read as a stream.

    Three streaming queries share the source:

    * ``records``: on-time counted records, de-duplicated by ``record_id``, counted per
      (election, county);
    * ``voters``: the same records de-duplicated by (election, county, voter), counted;
    * ``late``: records not on time, landed once each in their own table.

    Counts are kept as complete-mode aggregates whose size is bounded by elections
    times counties; each micro-batch replaces the count table, so a replayed batch
    rewrites the same rows. Returns the final counts.
    """
    use_rocksdb_state(spark)
    spec = voter_spec(spark, source_dir)
    out = output_dir or job_path(spark, "stream_turnout_counts", source_dir, STATE_LAYOUT)
    feed = read_feed_stream(spark, source_dir)
    good = feed.where(counted_filter() & on_time(spec))
    keys = ["election_code", "county_code"]

    records = good.dropDuplicates(["record_id"]).groupBy(*keys).agg(F.count(F.lit(1)).alias("records"))
    voters = good.dropDuplicates([*keys, "voter_id"]).groupBy(*keys).agg(F.count(F.lit(1)).alias("voters"))
    late = feed.where(~on_time(spec)).dropDuplicates(["record_id"])
    # The three queries share the source and run side by side.
    running = [
        start_caught_up(
            records.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(out + "/records")),
            out + "/checkpoint/records",
        ),
        start_caught_up(
            voters.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(out + "/voters")),
            out + "/checkpoint/voters",
        ),
        start_caught_up(
            late.writeStream.format("parquet").option("path", out + "/late").outputMode("append"),
            out + "/checkpoint/late",
        ),
    ]
    try:
        for query in running:
            query.awaitTermination()
    finally:  # one that failed must not leave the others running
        for query in running:
            query.stop()

    counts = spark.read.parquet(out + "/voters").join(spark.read.parquet(out + "/records"), keys)
    return counts.select(*keys, F.col("voters").cast("bigint"), F.col("records").cast("bigint"))


def late_records(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The late-records output of :func:`stream_turnout_counts`."""
    out = output_dir or job_path(spark, "stream_turnout_counts", source_dir, STATE_LAYOUT)
    return spark.read.parquet(out + "/late")
