"""The command-line runner."""

import os

from encore.__main__ import available, main


def test_every_job_is_available():
    jobs = available()
    assert "build_songplays" in jobs and "etl_bulk" in jobs and "validate_log_feed" in jobs
    assert all(name == fn.__name__ for name, fn in jobs.items())


def test_runs_a_job_and_writes_its_result(spark, sf001, scratch):
    out = os.path.join(scratch, "top")
    assert main(["top_songs", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("song_id").distinct().count() > 0


def test_passes_job_parameters(spark, sf001, capsys):
    assert main(["validate_song_feed", sf001, "--set", "mode=insert", "--show", "3"]) == 0
    assert "rule" in capsys.readouterr().out


def test_a_refused_load_exits_with_an_error(spark, sf001):
    assert main(["load_song_feed", sf001]) == 1
    assert main(["build_songs", sf001, "--show", "1"]) == 0
