"""Command line: run one job over a folder of tables and write its result as Parquet.

    python -m msgflow topic_partition_stats /data/tables /data/out/stats
    spark-submit --py-files msgflow.zip msgflow/cli.py consumer_lag /data/tables /data/out/lag
    python -m msgflow hot_key_report /data/tables /data/out/hot --param k=50

Parameters are passed as ``--param name=value`` (integers and floats are converted).
The session comes from the environment (``spark-submit`` or a local default).
"""

from __future__ import annotations

import argparse
import sys


def jobs() -> dict:
    """Every job of :mod:`msgflow.plans` by name."""
    import inspect

    from msgflow.plans import audits, ingest, records

    out = {}
    for module in (records, audits, ingest):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"]:
                out[name] = fn
    return out


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="msgflow", description="Run one msgflow job.")
    parser.add_argument("job", choices=sorted(jobs()), metavar="job", help="job name, such as topic_partition_stats")
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="where to write the result as Parquet (must not exist)")
    parser.add_argument("--param", action="append", default=[], help="job parameter name=value")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = _value(value)
    if spark is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"msgflow-{args.job}").getOrCreate()
    jobs()[args.job](spark, args.tables, **params).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
