"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set stripped from both ends of a field
# (control characters and the space; U+00A0 and other Unicode spaces are kept).
EDGE_CHARS = "".join(chr(c) for c in range(0x21))

# A count field: optional sign, then ASCII digits only.
COUNT_PATTERN = r"^[+-]?[0-9]+$"

# The three link types a click row may name.
LINK_TYPES = ("external", "link", "other")

FIELD_SEP = "\t"
TAG_SEP = "#"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_edges(c: str | Column) -> Column:
    """Strip U+0000..U+0020 from both ends; null stays null."""
    return F.btrim(col(c), F.lit(EDGE_CHARS))


def make_tag(curr: str | Column, link_type: str | Column) -> Column:
    """Key of a click row: trimmed page, '#', trimmed link type.

    `concat` yields null when either part is null, so rows without a page or
    type never form a key.
    """
    return F.concat(trim_edges(curr), F.lit(TAG_SEP), trim_edges(link_type))


def parse_count(text: str | Column) -> Column:
    """Signed 64-bit count from text, or null when the text is not one.

    The field is trimmed like every other field; the rest must be an optional
    sign and ASCII digits that fit in 64 bits (`try_cast` gives null on
    overflow).
    """
    t = trim_edges(text)
    return F.when(t.rlike(COUNT_PATTERN), t.try_cast("long"))


def drop_cr(line: str | Column) -> Column:
    """Remove one trailing carriage return (the CR of a CR LF line end)."""
    c = col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(line: str | Column) -> Column:
    """Array of TAB-separated fields; trailing empty fields are kept."""
    return F.split(col(line), FIELD_SEP, -1)


def field(fields: Column, i: int) -> Column:
    """The i-th field (1-based) of a split line, or null if the line is shorter."""
    return F.get(fields, i - 1)


def has_line_break_or_tab(c: str | Column) -> Column:
    return col(c).rlike("[\t\r\n]")
