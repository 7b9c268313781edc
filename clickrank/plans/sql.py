"""Shared fragments for the reference SQL kept beside each job.

The reference SQL states in plain DuckDB what a job returns; tests run it
over the same tables and compare. It is never executed by the jobs.
"""

from __future__ import annotations


def trim_sql(x: str) -> str:
    """DuckDB: strip U+0000..U+0020 from both ends of `x`."""
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


TAG_SQL = f"{trim_sql('curr')} || '#' || {trim_sql('type')}"

# Counted click rows: tag built from trimmed page and type, nulls left out.
COUNTED_SQL = f"""counted AS (
  SELECT month, prev, {TAG_SQL} AS tag, n
  FROM clickstream
  WHERE curr IS NOT NULL AND type IS NOT NULL AND n IS NOT NULL
)"""

MONTHLY_SQL = """monthly AS (
  SELECT month, tag, CAST(sum(n) AS BIGINT) AS total FROM counted GROUP BY month, tag
)"""


def month_sql(value: str) -> str:
    return f"DATE '{value}'"
