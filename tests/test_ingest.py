"""Incremental dump ingest: once per file, resumable, idempotent, quarantining."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from clickrank.plans import ingest
from clickrank.plans.dumps import accepted, parsed_lines


def _lines(spark):
    # Made-up dump lines for three files, including a header, a short line,
    # a bad count, a CRLF line and a line delivered twice.
    t0 = datetime(2031, 4, 2)
    rows = []
    for f, (name, when) in enumerate(
        [
            ("clickstream-x-2031-03.p0.s0.tsv.gz", t0),
            ("clickstream-x-2031-03.p0.s1.tsv.gz", t0 + timedelta(hours=5)),
            ("clickstream-x-2031-04.p0.s0.tsv.gz", t0 + timedelta(days=30)),
        ]
    ):
        rows.append((name, 1, "prev\tcurr\ttype\tn", when))
        for i in range(2, 40):
            rows.append((name, i, f"r{i}\tP{i % 5}\tlink\t{i + f}", when))
        rows.append((name, 40, "short\tline", when))
        rows.append((name, 41, "a\tb\tlink\t1.5", when))
        rows.append((name, 42, "a\tb\tlink\t7\r", when))
        rows.append((name, 42, "a\tb\tlink\t7\r", when))
    return spark.createDataFrame(rows, "source_file string, line_no long, line string, delivered_at timestamp")


def test_runs_resume_and_never_double_count(spark):
    lines = _lines(spark)
    base = tempfile.mkdtemp(prefix="clickrank-ingest-")
    target, ledger, quarantine = f"{base}/t", f"{base}/l", f"{base}/q"
    first = lines.where("delivered_at < TIMESTAMP '2031-04-02 03:00:00'")
    assert ingest.ingest_new_files(spark, first, target, ledger, quarantine) == [
        "clickstream-x-2031-03.p0.s0.tsv.gz"
    ]
    # A run that writes the next file but stops before recording it.
    upto = lines.where("delivered_at < TIMESTAMP '2031-04-10 00:00:00'")
    pending = ingest.pending_files(spark, upto, ledger)
    ingest.write_files(upto, pending, target, quarantine)
    ingest.ingest_new_files(spark, upto, target, ledger, quarantine)
    ingest.ingest_new_files(spark, lines, target, ledger, quarantine)
    assert ingest.ingest_new_files(spark, lines, target, ledger, quarantine) == []
    redelivered = lines.unionByName(first)
    assert ingest.ingest_new_files(spark, redelivered, target, ledger, quarantine) == []
    got = sorted(map(tuple, ingest.read_target(spark, target).collect()), key=repr)
    want = sorted(map(tuple, accepted(parsed_lines(lines)).collect()), key=repr)
    assert got == want
    assert len(got) == 3 * 39
    reasons = {r.reason for r in spark.read.parquet(quarantine).collect()}
    assert reasons == {"short", "bad_count"}
    assert spark.read.parquet(quarantine).count() == 3 * 3
