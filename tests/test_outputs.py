"""Tables the jobs write besides their result: complete, and replaced on a rerun."""

from __future__ import annotations

import tempfile

from civicscore.plans import feed, reports, scoring


def test_quarantine_and_clean_split_the_file(spark, sf001):
    out = tempfile.mkdtemp(prefix="civicscore-out-")
    quarantined = reports.quarantine_unusable_registration(spark, sf001, output_dir=out)
    clean = spark.read.parquet(out + "/clean")
    voters = spark.read.parquet(f"{sf001}/voter_file.parquet")
    assert quarantined.count() + clean.count() == voters.count()
    assert clean.exceptAll(voters).count() == 0
    assert {r["reason"] for r in quarantined.select("reason").distinct().collect()} == {"missing", "unparseable"}


def test_dedup_scoring_quarantines_the_repeats(spark, sf001):
    out = tempfile.mkdtemp(prefix="civicscore-out-")
    scored = scoring.score_voter_file_dedup(spark, sf001, output_dir=out)
    quarantine = spark.read.parquet(out + "/quarantine")
    repeats = scoring.find_duplicates(spark, sf001)
    cols = repeats.columns
    assert quarantine.select(*cols).exceptAll(repeats).count() == 0
    assert repeats.exceptAll(quarantine.select(*cols)).count() == 0
    first = scored.count()
    again = scoring.score_voter_file_dedup(spark, sf001, output_dir=out)  # replaces, never appends
    assert again.count() == first


def test_deduplicated_feed_is_written_once_per_record(spark, sf001):
    out = tempfile.mkdtemp(prefix="civicscore-out-") + "/records"
    first = feed.dedupe_vote_history(spark, sf001, output_dir=out).count()
    records = feed.dedupe_vote_history(spark, sf001, output_dir=out)  # replaces, never appends
    assert records.count() == first == records.select("record_id").distinct().count()
    raw = spark.read.parquet(f"{sf001}/vote_history.parquet")
    assert records.count() == raw.select("record_id").distinct().count()
