"""The command-line runner lists every job and runs one into a new folder."""

from __future__ import annotations

import tempfile

import pytest

from clickrank.__main__ import jobs, main

from .conftest import tables_dir


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("top_k_followup", "stream_sessions", "click_pagerank", "ingest_dump_lines"):
        assert name in out
    assert len(jobs()) >= 60


def test_run_writes_parquet_with_parameters(spark):
    out = tempfile.mkdtemp(prefix="clickrank-cli-") + "/result"
    assert main(["run", "top_k_tags", "--tables", tables_dir("sf0.001"), "--out", out, "--set", "k=7"]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 8))


def test_run_rejects_unknown_parameters():
    with pytest.raises(SystemExit):
        main(["run", "top_k_tags", "--tables", "x", "--out", "y", "--set", "nope=1"])
