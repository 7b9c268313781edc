"""Column functions, text readers and writers on small hand-built inputs."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickrank.functions.columns import make_tag, parse_count, trim_edges
from clickrank.plans.followup import followup_totals
from clickrank.sources.sinks import write_ranking, write_totals
from clickrank.sources.text import (
    read_click_text,
    read_ranking_text,
    read_text_numbered,
    read_totals_text,
)


def _write(path: str, lines: list[str], end: str = "\n", gz: bool = False) -> None:
    data = "".join(line + end for line in lines).encode("utf-8")
    if gz:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


def _dir() -> str:
    return tempfile.mkdtemp(prefix="clickrank-test-")


def test_trim_tag_and_count(spark):
    rows = [
        (" a\u000b", "link ", "+5"),
        ("b ", "LINK", "-5"),
        ("c", None, "007"),
        (None, "link", "1.5"),
        ("d", "other", "99999999999999999999"),
        ("e", "other", " 12 "),
        ("f", "other", "٣"),  # an Arabic-Indic digit, not ASCII
    ]
    df = spark.createDataFrame(rows, "curr string, type string, n string")
    got = df.select(
        trim_edges("curr").alias("t"), make_tag("curr", "type").alias("tag"), parse_count("n").alias("n")
    ).collect()
    assert [r.t for r in got] == ["a", "b ", "c", None, "d", "e", "f"]
    assert [r.tag for r in got] == ["a#link", "b #LINK", None, None, "d#other", "e#other", "f#other"]
    assert [r.n for r in got] == [5, -5, 7, None, None, 12, None]


# Made up for the test: two periods of clicks, tab separated, with padding,
# quotes, accents and a case variant.
PERIOD_A = [
    "other-search\tAlpha\texternal\t50",
    "other-empty\tAlpha\texternal\t31",
    "Beta\tAlpha\tlink\t20",
    "other-search\tCafé\texternal\t60",
    "Alpha\tBeta\tlink\t15",
    "Gamma\t Beta \t link\t 25 ",
    "other-search\tGamma\texternal\t40",
    'other-search\t"Quoted"\texternal\t45',
    "other-empty\tGone\tother\t70",
    "Alpha\tDelta\tlink\t12",
]
PERIOD_B = [
    "other-search\tAlpha\texternal\t10",
    "other-empty\tAlpha\texternal\t11",
    "Beta\tAlpha\tlink\t500",
    "other-search\tCafé\texternal\t33",
    "Alpha\tBeta\tlink\t90",
    "Gamma\tBeta\tlink\t10",
    "other-search\tGamma\texternal\t77",
    'other-search\t"Quoted"\texternal\t21',
    "other-search\talpha\texternal\t13",
    "other-search\tNew\texternal\t999",
]


def _tags(df):
    return df.select(F.concat("curr", F.lit("#"), "type").alias("tag"), "n")


def test_hand_fixture_followup(spark):
    d = _dir()
    _write(f"{d}/a.tsv", PERIOD_A)
    _write(f"{d}/b.tsv", PERIOD_B, end="\r\n")
    a = _tags(read_click_text(spark, f"{d}/a.tsv"))
    b = _tags(read_click_text(spark, f"{d}/b.tsv"))
    out = followup_totals(a, b, k=5).orderBy(F.desc("total"), "tag").collect()
    assert [(r.total, r.tag) for r in out] == [
        (100, "Beta#link"),
        (33, "Café#external"),
        (21, '"Quoted"#external'),
        (21, "Alpha#external"),
    ]


def test_gzip_equals_plain_and_extra_fields_ignored(spark):
    d = _dir()
    lines = PERIOD_A + ["x\ty\tlink\t3\tignored"]
    _write(f"{d}/plain.tsv", lines)
    _write(f"{d}/packed.tsv.gz", lines, end="\r\n", gz=True)
    plain = sorted(read_click_text(spark, f"{d}/plain.tsv").collect())
    packed = sorted(read_click_text(spark, f"{d}/packed.tsv.gz").collect())
    assert plain == packed
    assert len(plain) == 11


def test_sum_does_not_wrap_at_32_bits(spark):
    d = _dir()
    _write(f"{d}/big.tsv", ["p\tX\tlink\t2147483647", "q\tX\tlink\t1"])
    total = _tags(read_click_text(spark, f"{d}/big.tsv")).groupBy("tag").agg(F.sum("n")).first()[1]
    assert total == 2147483648


# Made-up malformed lines: bad counts, a missing field, a blank line, a header.
@pytest.mark.parametrize(
    "bad",
    ["p\tX\tlink\t1.5", "p\tX\tlink\tx", "p\tX\tlink\t", "p\tX\tlink", "", "prev\tcurr\ttype\tn"],
)
def test_malformed_line_fails_the_read(spark, bad):
    d = _dir()
    _write(f"{d}/bad.tsv", ["p\tX\tlink\t1", bad])
    with pytest.raises(PySparkException) as err:
        read_click_text(spark, f"{d}/bad.tsv").collect()
    assert "malformed click line" in str(err.value)


def test_ranking_keys_taken_exactly(spark):
    d = _dir()
    _write(f"{d}/keys.txt", ["10\tAlpha#external ", "9\tBeta#link", "9\tBeta#link"], end="\r\n")
    keys = [r.tag for r in read_ranking_text(spark, f"{d}/keys.txt").collect()]
    assert keys == ["Alpha#external ", "Beta#link", "Beta#link"]
    _write(f"{d}/short.txt", ["10"])
    with pytest.raises(PySparkException):
        read_ranking_text(spark, f"{d}/short.txt").collect()
    with pytest.raises(PySparkException):
        read_ranking_text(spark, f"{d}/missing.txt").collect()


def test_totals_round_trip_and_existing_target(spark):
    d = _dir()
    df = spark.createDataFrame([("a#link", 5), ('"q"#external', 7), ("é#other", 2)], "tag string, total long")
    write_totals(df.repartition(3), f"{d}/t")
    assert sorted(read_totals_text(spark, f"{d}/t").collect()) == sorted(df.collect())
    with pytest.raises(PySparkException):
        write_totals(df, f"{d}/t")


def test_writer_rejects_tab_in_key(spark):
    d = _dir()
    df = spark.createDataFrame([("a\tb#link", 5)], "tag string, total long")
    with pytest.raises(PySparkException):
        write_totals(df, f"{d}/t")


def test_ranking_files_are_globally_ordered(spark):
    d = _dir()
    rows = [(f"k{i:04d}", (i * 7919) % 501) for i in range(2000)]
    df = spark.createDataFrame(rows, "tag string, total long").repartition(7)
    write_ranking(df, f"{d}/r")
    lines = read_text_numbered(spark, f"{d}/r").orderBy("line_no").collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [ln.line for ln in lines] == [f"{t}\t{tag}" for tag, t in expected]
    assert [ln.line_no for ln in lines] == list(range(1, 2001))


def test_single_file_export(spark):
    d = _dir()
    df = spark.createDataFrame([("b", 1), ("a", 1), ("c", 9)], "tag string, total long").repartition(3)
    write_ranking(df, f"{d}/one", single_file=True)
    data = [f for f in os.listdir(f"{d}/one") if f.startswith("part-")]
    assert len(data) == 1
    with open(f"{d}/one/{data[0]}", encoding="utf-8") as f:
        assert f.read() == "9\tc\n1\ta\n1\tb\n"
