"""Command line: run any job over a folder of tables and save its result.

    python -m clickrank list
    python -m clickrank run top_k_followup --tables /data/tables --out /data/out \\
        --set month_a=2031-03-01 --set k=500

    python -m clickrank text followup_job /data/2031-03 /data/2031-04 /data/out
    python -m clickrank text key_list_followup_job /data/2031-04 /data/a.txt,/data/b.txt /data/out

`text` runs a job over folders of text files; its paths come in the order the
job takes them, several for one place joined by commas.
`run` writes the result as Parquet to a new folder (use spark-submit with
`-m`-style entry or set PYSPARK options to point it at a cluster).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clickrank.plans import dumps, feed, followup, graph, keylists, learn, loads, pages, restore, tags
from clickrank.plans import jobs as text_plans

MODULES = (followup, tags, pages, loads, restore, keylists, dumps, graph, feed, learn)


def jobs() -> dict:
    """Every function of the plan modules shaped job(spark, tables_dir, ...)."""
    found = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def text_jobs() -> dict:
    """The jobs from text files to text files."""
    return {name: fn for name, fn in vars(text_plans).items() if name.endswith("_job")}


def _convert(fn, key: str, raw: str):
    default = inspect.signature(fn).parameters[key].default
    if isinstance(default, bool):
        return raw.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(raw)
    if isinstance(default, float):
        return float(raw)
    return raw


def _run_text(job: str, paths: list[str], options: dict) -> int:
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"clickrank-{job}").getOrCreate()
    text_jobs()[job](spark, *[p.split(",") if "," in p else p for p in paths], **options)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickrank")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the Parquet tables")
    run.add_argument("--out", required=True, help="new folder for the result")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    text = sub.add_parser("text", help="run a job over folders of text files")
    text.add_argument("job", choices=sorted(text_jobs()))
    text.add_argument("paths", nargs="+", help="input paths, then the new output folder")
    text.add_argument("--k", type=int, help="how many tags to rank")
    args = parser.parse_args(argv)
    if args.command == "text":
        return _run_text(args.job, args.paths, {} if args.k is None else {"k": args.k})
    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()[0] if inspect.getdoc(fn) else ""
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see `python -m clickrank list`")
    fn = registry[args.job]
    params = {}
    for item in args.set:
        key, _, raw = item.partition("=")
        if key not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} has no parameter {key!r}")
        params[key] = _convert(fn, key, raw)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"clickrank-{args.job}").getOrCreate()
    fn(spark, args.tables, **params).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
