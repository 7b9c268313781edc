"""The four batch jobs of the classic text pipeline, over folders of files.

1. `tag_totals_job`: click dump text -> ``tag<TAB>total`` part files.
2. `rank_totals_job`: totals part files -> one ranking file with the top k.
3. `key_list_followup_job`: click dump text + a saved key list ->
   ``tag<TAB>total`` part files for the listed keys.
4. `rank_followup_job`: totals part files -> one ranking file with every row.

`followup_job` does the four in one go, from two folders of dumps.

Each takes input and output paths. Outputs go to a new folder and appear
only when the job succeeds; an existing output folder is refused. A
malformed input line fails the job and leaves no output. The tag of a click
line is ``trim(field 2) + '#' + trim(field 3)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.operators.aggregate import sum_by_key
from clickrank.operators.matching import key_set, sum_matching
from clickrank.operators.ranking import order_by_total, top_k
from clickrank.sources.sinks import write_ranking, write_totals
from clickrank.sources.text import read_click_text, read_ranking_text, read_totals_text
from clickrank.workspace import publish_atomically


def click_tags(clicks: DataFrame) -> DataFrame:
    """(tag, n) of parsed click lines (fields are already trimmed)."""
    return clicks.select(F.concat("curr", F.lit("#"), "type").alias("tag"), "n")


def tag_totals_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Sum clicks per tag over every file under `input_path`; write totals files."""
    totals = sum_by_key(click_tags(read_click_text(spark, input_path)))
    publish_atomically(spark, output_path, lambda staging: write_totals(totals, staging))


def rank_totals_job(spark: SparkSession, input_path: str, output_path: str, k: int = 1000) -> None:
    """Read all totals part files, keep the k largest, write one ranking file."""
    best = top_k(read_totals_text(spark, input_path), k, order_by_total(), rank=None)
    publish_atomically(
        spark, output_path, lambda staging: write_ranking(best, staging, single_file=True)
    )


def key_list_followup_job(
    spark: SparkSession, clicks_path: str, key_list_path: str | list[str], output_path: str
) -> None:
    """Sum the clicks of the tags named in one or more saved key lists; write totals files.

    Keys are the second field of the list's lines, exactly as written; a key
    repeated in the list acts once; a key without clicks gives no row. A
    missing list file is an error; an empty list gives an empty result.
    """
    keys = key_set(read_ranking_text(spark, key_list_path))
    totals = sum_matching(click_tags(read_click_text(spark, clicks_path)), keys)
    publish_atomically(spark, output_path, lambda staging: write_totals(totals, staging))


def rank_followup_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Sort every follow-up total into one ranking file; nothing is cut.

    Gathered into one file, so meant for results bounded by a key list.
    """
    totals = read_totals_text(spark, input_path)
    publish_atomically(
        spark, output_path, lambda staging: write_ranking(totals, staging, single_file=True)
    )


def followup_job(
    spark: SparkSession, clicks_path: str, later_clicks_path: str, output_path: str, k: int = 1000
) -> None:
    """Rank the later clicks of the k tags with the most clicks in the first dumps; one file."""
    first = sum_by_key(click_tags(read_click_text(spark, clicks_path)))
    keys = top_k(first, k, order_by_total(), rank=None).select("tag")
    totals = sum_matching(click_tags(read_click_text(spark, later_clicks_path)), keys, max_keys=k)
    publish_atomically(
        spark, output_path, lambda staging: write_ranking(totals, staging, single_file=True)
    )
