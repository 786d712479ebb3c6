"""Reading voter files: a delimited export with every cell as text, and column checks."""

from __future__ import annotations

import os

import pytest

from civicscore.sources.voter_file import read_voter_file, select_voter_columns
from tests import fixtures as fx


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    # Made-up rows, including the text 'null', empty text and padding-sensitive dates.
    path = os.path.join(scratch_dir, "export.csv")
    header = ",".join(fx.COLUMNS)
    lines = [header]
    for r in fx.ROWS:
        lines.append(",".join("" if v is None else v for v in r))
    lines.append('13,D,"null","",Y,"",N,Y,004')
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    df = read_voter_file(spark, path, fmt="csv")
    assert all(t == "string" for _, t in df.dtypes)
    rows = {r["voter_id"]: r for r in select_voter_columns(df, fx.spec()).collect()}
    assert rows["13"]["dob"] == "null"
    assert rows["1"]["dob"] == "03/15/1950" and rows["2"]["dob"] == "7/4/1980"
    assert rows["3"]["dob"] is None  # an empty field is missing
    typed = read_voter_file(spark, path, fmt="csv", id_type="bigint")
    assert dict(typed.dtypes)["voter_id"] == "bigint"


def test_missing_columns_are_all_named(spark):
    df = fx.frame(spark).drop("dob", "g14")
    with pytest.raises(KeyError) as err:
        select_voter_columns(df, fx.spec())
    assert "dob" in str(err.value) and "g14" in str(err.value)


def test_command_line_runner(spark, sf0001, capsys):
    from civicscore.__main__ import main

    assert main(["election_weights", sf0001]) == 0
    assert "election_weights: 15 rows" in capsys.readouterr().out


def test_pandas_jobs_need_the_package_only_on_the_driver(sf0001, scratch_dir):
    """Python workers get the pandas functions with the task, not by importing the package."""
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = (
        "import sys, tempfile\n"
        f"sys.path.insert(0, {root!r})\n"
        "from pyspark.sql import SparkSession\n"
        "spark = (SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false')\n"
        "         .config('spark.checkpoint.dir', tempfile.mkdtemp()).getOrCreate())\n"
        "from civicscore.plans import registrations, reports\n"
        f"print('priors', reports.fit_beta_prior(spark, {sf0001!r}).count())\n"
        f"print('versions', registrations.registration_history_scd2(spark, {sf0001!r}).count())\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", script], cwd=scratch_dir, env=env, capture_output=True, text=True, timeout=600
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "priors" in done.stdout and "versions" in done.stdout
