"""Tab-separated text: click dumps, totals files and ranking files.

The formats have no header, no quoting and no escaping; quotes are ordinary
characters, so everything is read with `spark.read.text` and split on TAB
(never with the CSV reader, which would strip or add quotes). Gzip files are
read the same way: Spark picks the codec from the `.gz` suffix. A gzip file
cannot be split, so one task reads each such file; convert dumps that are
read repeatedly to Parquet once.

Line ends: Spark's text reader ends a line at LF, CR LF or CR, so CR LF and
LF files give the same lines; `drop_cr` also strips a CR left on a line
that came from a table.

Formats
-------
clicks   ``prev<TAB>curr<TAB>type<TAB>n`` (fields after the fourth ignored)
totals   ``tag<TAB>total``
ranking  ``total<TAB>tag``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.columns import (
    drop_cr,
    field,
    parse_count,
    split_fields,
    trim_edges,
)
from clickrank.operators.ranking import global_rank

# Status of a click line, first that applies.
ACCEPTED, BLANK, SHORT, BAD_COUNT = "accepted", "blank", "short", "bad_count"


def click_line_columns(line: str | Column) -> dict[str, Column]:
    """Parsed fields and status of one raw click line (CR already or not dropped).

    status is the first of: blank (nothing left after trimming), short (fewer
    than four TAB fields), bad_count (field 4 is not a signed 64-bit integer),
    accepted.
    """
    clean = drop_cr(line)
    parts = split_fields(clean)
    n = parse_count(field(parts, 4))
    status = (
        F.when(trim_edges(clean) == "", F.lit(BLANK))
        .when(F.size(parts) < 4, F.lit(SHORT))
        .when(n.isNull(), F.lit(BAD_COUNT))
        .otherwise(F.lit(ACCEPTED))
    )
    return {
        "prev": trim_edges(field(parts, 1)),
        "curr": trim_edges(field(parts, 2)),
        "type": trim_edges(field(parts, 3)),
        "n": n,
        "status": status,
    }


def parse_click_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """(keep..., prev, curr, type, n, status) for every line; nothing fails."""
    cols = click_line_columns(line)
    return lines.select(*keep, *[c.alias(name) for name, c in cols.items()])


def _fail_unless(ok: Column, message: Column) -> Column:
    # A filter predicate is always evaluated, so a bad line can never be
    # pruned away before it is checked.
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(message))


def _lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines end with LF only, so a CR inside a field stays; one before the LF is dropped later."""
    return spark.read.text(path, lineSep="\n")


def read_click_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read click TSV files (plain or gzip) into (prev, curr, type, n).

    prev, curr and type are trimmed of U+0000..U+0020; n is a signed 64-bit
    integer. Any malformed line (blank, fewer than four fields, bad count)
    fails the read with an error naming the file and the line.
    """
    raw = _lines(spark, path)
    cols = click_line_columns("value")
    parsed = raw.select(
        F.col("value"),
        F.col("_metadata.file_path").alias("_file"),
        *[c.alias(name) for name, c in cols.items()],
    )
    message = F.concat(
        F.lit("malformed click line ("),
        F.col("status"),
        F.lit(") in "),
        F.col("_file"),
        F.lit(": "),
        F.to_json(F.struct(F.col("value").alias("line"))),
    )
    checked = parsed.where(_fail_unless(F.col("status") == ACCEPTED, message))
    return checked.select("prev", "curr", "type", "n")


def ranking_line_columns(line: str | Column) -> dict[str, Column]:
    """Fields of a ``total<TAB>tag`` line taken exactly as written.

    Only the line end is dropped: the tag keeps any spaces, and the total is
    not parsed.
    """
    parts = split_fields(drop_cr(line))
    return {"total_text": field(parts, 1), "tag": field(parts, 2), "_fields": F.size(parts)}


def parse_ranking_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """(keep..., total_text, tag); a line with fewer than two fields fails the read."""
    cols = ranking_line_columns(line)
    parsed = lines.select(*keep, F.col(line).alias("_line"), *[c.alias(k) for k, c in cols.items()])
    message = F.concat(
        F.lit("ranking line without a key field: "),
        F.to_json(F.struct(F.col("_line").alias("line"))),
    )
    return parsed.where(_fail_unless(F.col("_fields") >= 2, message)).select(
        *keep, "total_text", "tag"
    )


def read_ranking_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a saved ranking or key list file into (total_text, tag).

    A missing file is an error; an empty file gives no rows.
    """
    return parse_ranking_lines(_lines(spark, path), line="value")


def read_totals_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read every ``tag<TAB>total`` part file of a folder into (tag, total).

    The tag is kept as written; the total is trimmed and parsed strictly.
    A malformed line fails the read.
    """
    raw = _lines(spark, path)
    parts = split_fields(drop_cr(F.col("value")))
    parsed = raw.select(
        F.col("value"),
        field(parts, 1).alias("tag"),
        parse_count(field(parts, 2)).alias("total"),
        F.size(parts).alias("_fields"),
    )
    ok = (F.col("_fields") >= 2) & F.col("total").isNotNull()
    message = F.concat(
        F.lit("malformed totals line: "), F.to_json(F.struct(F.col("value").alias("line")))
    )
    return parsed.where(_fail_unless(ok, message)).select("tag", "total")


def read_text_numbered(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of text files in file-path order, then file order.

    Line numbers run from 1 across the files of a folder. Position inside a
    file comes from the split offset plus the row's place in its split, so
    large files read by several tasks are numbered correctly too.
    """
    raw = _lines(spark, path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    order = [F.col("_file").asc(), F.col("_block").asc(), F.col("_row").asc()]
    ranked = global_rank(raw, order, rank="line_no")
    return ranked.select(F.col("line_no").cast("long"), "line")
