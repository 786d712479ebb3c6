"""Run one job from the command line.

    python -m civicscore <job> <source_dir> [--output <dir>] [--format parquet|csv]

``source_dir`` holds the tables as ``<name>.parquet``. Without ``--output`` the job's
own tables (if any) are written under the session's ``spark.checkpoint.dir`` and the
result's row count is printed; with ``--output`` the result is also written there.
"""

from __future__ import annotations

import argparse
import sys

from civicscore.plans import feed, registrations, reports, scoring
from civicscore.streaming import feeds as feed_streams
from civicscore.streaming import registrations as registration_streams

MODULES = (scoring, reports, feed, registrations, feed_streams, registration_streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m civicscore")
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"civicscore-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.source_dir)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.output)
        else:
            writer.parquet(args.output)
        print(f"{args.job}: wrote {args.output}")
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
