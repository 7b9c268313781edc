"""Link-graph analytics over one month of clicks.

The graph: pages are nodes; for rows whose trimmed type is exactly 'link',
an edge prev -> curr weighted by the month's summed clicks. See
`clickrank.operators.graph` for the algorithms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.operators.density import core_numbers, triangles
from clickrank.operators.graph import (
    communities,
    connected_components,
    hits,
    hops_from,
    likeliest_paths,
    link_edges,
    pagerank,
    strongest_two_hop_paths,
)
from clickrank.plans.followup import MONTH_B
from clickrank.sources.tables import clickstream
from clickrank.workspace import cut_lineage

FRONT_PAGE = "Front_Page"


def _edges(spark: SparkSession, tables_dir: str, month) -> DataFrame:
    return link_edges(clickstream(spark, tables_dir), month)


def click_pagerank(spark: SparkSession, tables_dir: str, month=MONTH_B) -> DataFrame:
    """PageRank of pages over the month's click-weighted link graph: page, rank."""
    return pagerank(_edges(spark, tables_dir, month))


def hub_authority_scores(spark: SparkSession, tables_dir: str, month=MONTH_B) -> DataFrame:
    """Hub and authority scores of pages: page, hub, authority."""
    return hits(_edges(spark, tables_dir, month))


def link_components(spark: SparkSession, tables_dir: str, month=MONTH_B) -> DataFrame:
    """Connected groups of pages, direction ignored: page, component, size."""
    return connected_components(_edges(spark, tables_dir, month))


def hops_from_front_page(
    spark: SparkSession, tables_dir: str, month=MONTH_B, source: str = FRONT_PAGE
) -> DataFrame:
    """Fewest link clicks from the front page to each reachable page: page, hops."""
    return hops_from(_edges(spark, tables_dir, month), source)


def likeliest_path_from_front_page(
    spark: SparkSession, tables_dir: str, month=MONTH_B, source: str = FRONT_PAGE
) -> DataFrame:
    """The most probable way by links from the front page to every page it reaches: page, probability, path."""
    return likeliest_paths(_edges(spark, tables_dir, month), source)


def link_communities(spark: SparkSession, tables_dir: str, month=MONTH_B) -> DataFrame:
    """Communities of densely linked pages by modularity: page, community, size."""
    return communities(_edges(spark, tables_dir, month))


def two_hop_paths(spark: SparkSession, tables_dir: str, month=MONTH_B, k: int = 1000) -> DataFrame:
    """The k strongest two-step click paths a -> b -> c: rank, page_a, page_b, page_c, strength."""
    return strongest_two_hop_paths(_edges(spark, tables_dir, month), k)


def link_core_numbers(spark: SparkSession, tables_dir: str, month=MONTH_B) -> DataFrame:
    """How deep each page sits in the densely linked core: page, neighbours, core."""
    found = core_numbers(cut_lineage(_edges(spark, tables_dir, month)))
    return found.select("page", "neighbours", F.col("core").cast("int").alias("core"))


def link_triangles(spark: SparkSession, tables_dir: str, month=MONTH_B) -> DataFrame:
    """How often a page's neighbours link to each other: page, neighbours, triangles, clustering.

    clustering is the share of all pairs of neighbours; null for pages with fewer than two.
    """
    found = triangles(cut_lineage(_edges(spark, tables_dir, month)))
    n = F.col("neighbours")
    return found.withColumn("clustering", F.when(n > 1, F.col("triangles") / (n * (n - 1) / 2)))


EDGES_SQL = """edges AS (
  SELECT regexp_replace(prev, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS src,
         regexp_replace(curr, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS dst,
         CAST(sum(n) AS BIGINT) AS weight
  FROM clickstream
  WHERE month = DATE '2031-04-01'
    AND regexp_replace(type, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = 'link'
    AND prev IS NOT NULL AND curr IS NOT NULL AND n IS NOT NULL
  GROUP BY src, dst)"""

TWO_HOP_PATHS_SQL = f"""
WITH {EDGES_SQL}
SELECT CAST(row_number() OVER (ORDER BY strength DESC, page_a, page_b, page_c) AS INTEGER) AS rank,
       page_a, page_b, page_c, strength FROM (
  SELECT e1.src AS page_a, e1.dst AS page_b, e2.dst AS page_c, least(e1.weight, e2.weight) AS strength
  FROM edges e1 JOIN edges e2 ON e1.dst = e2.src
  WHERE e1.src <> e1.dst AND e2.src <> e2.dst AND e1.src <> e2.dst)
ORDER BY strength DESC, page_a, page_b, page_c LIMIT 1000
"""

HOPS_FROM_FRONT_PAGE_SQL = f"""
WITH RECURSIVE {EDGES_SQL},
walk(page, hops) AS (
  SELECT 'Front_Page', 0 WHERE EXISTS (SELECT 1 FROM edges WHERE src = 'Front_Page' OR dst = 'Front_Page')
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.page WHERE w.hops < 64)
SELECT page, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY page
"""

LINK_COMPONENTS_SQL = f"""
WITH RECURSIVE {EDGES_SQL},
und AS (SELECT src AS u, dst AS v FROM edges UNION SELECT dst, src FROM edges),
nodes AS (SELECT u AS page FROM und UNION SELECT v FROM und),
walk(page, root) AS (
  SELECT page, page FROM nodes
  UNION
  SELECT und.v, walk.root FROM walk JOIN und ON und.u = walk.page),
comp AS (SELECT page, min(root) AS component FROM walk GROUP BY page)
SELECT page, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""

LINK_TRIANGLES_SQL = f"""
WITH {EDGES_SQL},
und AS (SELECT src AS u, dst AS v FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
nodes AS (SELECT src AS page FROM edges UNION SELECT dst FROM edges),
deg AS (SELECT u, count(*) AS neighbours FROM und GROUP BY u),
tri AS (SELECT a.u, count(*) AS triangles FROM und a JOIN und b ON b.u = a.u AND a.v < b.v
        JOIN und c ON c.u = a.v AND c.v = b.v GROUP BY a.u)
SELECT page, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
  CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM nodes LEFT JOIN deg ON deg.u = page LEFT JOIN tri ON tri.u = page
"""
