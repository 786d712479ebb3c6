"""Streams resumed after a stop reach the batch results: nothing lost, nothing applied twice."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from civicscore.operators.feed import dedupe_vote_history
from civicscore.operators.registrations import apply_registration_changes
from civicscore.plans import reference_sql
from civicscore.streaming.feeds import stream_turnout_counts, stream_vote_history_dedup
from civicscore.streaming.registrations import stream_registration_upserts
from tests.compare import assert_same_rows, duckdb_over

PARTS = 4


def _split(table_path: str, out_dir: str, parts: int) -> list[str]:
    """Write the table's rows, in order, as ``parts`` files; return their paths."""
    table = pq.read_table(table_path)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _staged_source(sf_dir: str, feed: str):
    """A data folder whose ``feed`` table is a folder of parts, first half only; and the rest."""
    root = tempfile.mkdtemp(prefix="civicscore-stream-src-")
    for name in ("voter_file", "election_calendar"):
        shutil.copy(os.path.join(sf_dir, name + ".parquet"), os.path.join(root, name + ".parquet"))
    staging = tempfile.mkdtemp(prefix="civicscore-stream-parts-")
    parts = _split(os.path.join(sf_dir, feed + ".parquet"), staging, PARTS)
    table_dir = os.path.join(root, feed + ".parquet")
    os.makedirs(table_dir)
    for p in parts[: PARTS // 2]:
        shutil.copy(p, table_dir)
    return root, table_dir, parts[PARTS // 2 :]


def _arrive(table_dir: str, parts: list[str]) -> None:
    for p in parts:
        shutil.copy(p, table_dir)


def test_vote_history_dedup_resumes(spark, sf0001):
    root, table_dir, rest = _staged_source(sf0001, "vote_history")
    out = tempfile.mkdtemp(prefix="civicscore-stream-out-")
    stream_vote_history_dedup(spark, root, output_dir=out).count()
    _arrive(table_dir, rest)
    landed = stream_vote_history_dedup(spark, root, output_dir=out)
    again = stream_vote_history_dedup(spark, root, output_dir=out)  # nothing new: nothing added
    want = dedupe_vote_history(spark.read.parquet(os.path.join(sf0001, "vote_history.parquet")))
    assert landed.count() == want.count() == again.count()
    assert landed.select("record_id").distinct().count() == landed.count()
    assert landed.exceptAll(want).count() == 0


def test_turnout_counts_resume(spark, sf0001):
    root, table_dir, rest = _staged_source(sf0001, "vote_history")
    out = tempfile.mkdtemp(prefix="civicscore-stream-out-")
    stream_turnout_counts(spark, root, output_dir=out).count()
    _arrive(table_dir, rest)
    counts = stream_turnout_counts(spark, root, output_dir=out)
    con = duckdb_over(sf0001, ("vote_history", "election_calendar"))
    assert_same_rows(counts, con, reference_sql.STREAM_TURNOUT_COUNTS_SQL)
    late = spark.read.parquet(out + "/late")
    assert late.select("record_id").distinct().count() == late.count()


def test_registration_upserts_resume(spark, sf0001):
    root, table_dir, rest = _staged_source(sf0001, "registration_changes")
    out = tempfile.mkdtemp(prefix="civicscore-stream-out-")
    stream_registration_upserts(spark, root, output_dir=out, buckets=8).count()
    _arrive(table_dir, rest)
    current = stream_registration_upserts(spark, root, output_dir=out, buckets=8)
    voters = spark.read.parquet(os.path.join(sf0001, "voter_file.parquet"))
    changes = spark.read.parquet(os.path.join(sf0001, "registration_changes.parquet"))
    want = apply_registration_changes(voters, changes)
    assert current.count() == want.count()
    assert current.exceptAll(want).count() == 0 and want.exceptAll(current).count() == 0


def test_registration_upserts_recover_from_a_failed_batch(spark, sf0001, monkeypatch):
    import civicscore.streaming.registrations as upserts

    root, table_dir, rest = _staged_source(sf0001, "registration_changes")
    _arrive(table_dir, rest)
    out = tempfile.mkdtemp(prefix="civicscore-stream-out-")
    real = upserts._write_part
    writes = {"current": 0}

    def failing_once(*args, **kwargs):
        writes["current"] += 1
        if writes["current"] == 2:  # the first batch's rows, after its log append
            raise RuntimeError("simulated loss of the job")
        return real(*args, **kwargs)

    monkeypatch.setattr(upserts, "_write_part", failing_once)
    failed = False
    try:
        stream_registration_upserts(spark, root, output_dir=out, buckets=8)
    except Exception:
        failed = True
    assert failed
    monkeypatch.setattr(upserts, "_write_part", real)
    current = stream_registration_upserts(spark, root, output_dir=out, buckets=8)
    voters = spark.read.parquet(os.path.join(sf0001, "voter_file.parquet"))
    changes = spark.read.parquet(os.path.join(sf0001, "registration_changes.parquet"))
    want = apply_registration_changes(voters, changes)
    assert current.exceptAll(want).count() == 0 and want.exceptAll(current).count() == 0


def test_registration_upserts_write_only_the_named_voters(spark, sf0001):
    root, table_dir, _ = _staged_source(sf0001, "registration_changes")
    out = tempfile.mkdtemp(prefix="civicscore-stream-out-")
    before = stream_registration_upserts(spark, root, output_dir=out, buckets=8)
    voter = before.agg({"voter_id": "min"}).first()[0]
    first_rows = before.where(f"voter_id != {voter}").collect()
    files = {p: os.stat(p).st_mtime_ns for p in glob.glob(out + "/current/**/*.parquet", recursive=True)}

    changes = pq.read_table(os.path.join(sf0001, "registration_changes.parquet"))
    one = {c: None for c in changes.column_names} | {"change_id": 10**15, "voter_id": voter, "change_type": "REMOVE", "changed_at": datetime(2030, 1, 1)}
    pq.write_table(pa.Table.from_pylist([one], schema=changes.schema), os.path.join(table_dir, "part-one.parquet"))
    after = stream_registration_upserts(spark, root, output_dir=out, buckets=8).collect()
    assert sorted(map(repr, after)) == sorted(map(repr, first_rows))
    now = {p: os.stat(p).st_mtime_ns for p in glob.glob(out + "/current/**/*.parquet", recursive=True)}
    assert files.items() <= now.items()
    assert sum(pq.read_metadata(p).num_rows for p in now.keys() - files.keys()) == 1


def test_registration_upserts_start_anew_from_a_whole_part(spark, sf0001, monkeypatch):
    import civicscore.streaming.registrations as upserts

    monkeypatch.setattr(upserts, "WHOLE_EVERY", 3)
    root, table_dir, rest = _staged_source(sf0001, "registration_changes")
    _arrive(table_dir, rest)
    out = tempfile.mkdtemp(prefix="civicscore-stream-out-")
    current = stream_registration_upserts(spark, root, output_dir=out, buckets=8, files_per_batch=1)
    assert sorted(os.listdir(out + "/current/is_whole=true")) == ["batch=0", "batch=3"]
    voters, changes = (spark.read.parquet(os.path.join(sf0001, t + ".parquet")) for t in ("voter_file", "registration_changes"))
    want = apply_registration_changes(voters, changes)
    assert current.count() == want.count()
    assert current.exceptAll(want).count() == 0 and want.exceptAll(current).count() == 0
