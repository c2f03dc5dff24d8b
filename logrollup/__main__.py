"""Run one job from the command line.

    python -m logrollup JOB TABLE_FOLDER [--out PATH] [--show N] [--param KEY=VALUE ...]

JOB is the name of a job function in ``logrollup.plans`` (for example
``vpc_top_talkers`` or ``waf_dashboard``); ``python -m logrollup --list``
prints them. The result is written as Parquet to ``--out`` or its first
rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import json

from logrollup.plans import cloudtrail, firewall, quality, streams, vpc, waf

PREFIXES = ("vpc_", "waf_", "ct_", "cloudtrail_", "firewall_", "flow_", "trail_")


def jobs() -> dict:
    """Job functions of the plans modules: public, named by log family, taking (spark, base, ...)."""
    found = {}
    for module in (vpc, waf, cloudtrail, firewall, quality, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or not name.startswith(PREFIXES):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def parse_value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m logrollup", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--param", action="append", default=[], help="job parameter KEY=VALUE (JSON value)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing table folder")
    params = dict(p.split("=", 1) for p in args.param)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"logrollup-{args.job}").getOrCreate()
    df = registry[args.job](spark, args.tables, **{k: parse_value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
