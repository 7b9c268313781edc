"""Column-level building blocks: trimming, keys and strict count parsing."""

from clickrank.functions.columns import (
    COUNT_PATTERN,
    EDGE_CHARS,
    LINK_TYPES,
    drop_cr,
    field,
    has_line_break_or_tab,
    make_tag,
    parse_count,
    split_fields,
    trim_edges,
)

__all__ = [
    "COUNT_PATTERN",
    "EDGE_CHARS",
    "LINK_TYPES",
    "drop_cr",
    "field",
    "has_line_break_or_tab",
    "make_tag",
    "parse_count",
    "split_fields",
    "trim_edges",
]
