"""The command-line runner writes a job's result where asked."""

from __future__ import annotations

from keelson.__main__ import main
from keelson.jobs import all_jobs
from keelson.plans import rental_jobs
from tests.conftest import as_bag, data_dir, rows_of


def test_runner_writes_the_job_result(spark, tmp_path, capsys):
    base = data_dir("sf0.001")
    out = str(tmp_path / "out")
    assert main(["reservations_per_boat", base, "--out", out]) == 0
    got = as_bag(rows_of(spark.read.parquet(out).collect()))
    assert got == as_bag(rows_of(rental_jobs.reservations_per_boat(spark, base).collect()))
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(all_jobs()) and all(line.split()[0] in all_jobs() for line in listed)
