"""Run one job over a folder of input tables: ``python -m pricewise JOB ROOT [--show N] [--out PATH]``.

The session comes from ``spark-submit`` or the local defaults, with the
recommended settings of ``pricewise.session``; ``spark.checkpoint.dir`` must
name a folder every executor can reach when running on a cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from pricewise.plans import forecasting, loading, repricing, whatif
from pricewise.session import configure
from pricewise.streaming import merges, streams

MODULES = (loading, repricing, forecasting, whatif, streams, merges)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pricewise", description=__doc__)
    parser.add_argument("job", help="job name, for example price_recommendations")
    parser.add_argument("root", help="folder holding the input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--out", help="also write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"pricewise-{args.job}")).getOrCreate()
    result = find_job(args.job)(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
