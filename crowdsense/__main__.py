"""Run one named job from the command line.

    python -m crowdsense JOB TABLES_DIR [--show N] [--out PATH]

JOB is the name of a job function in ``crowdsense.plans`` (for example
``dangerous_crowds`` or ``drone_statistics_report``). The result is shown,
or written as Parquet to PATH. The session comes from ``spark-submit`` or a
local default.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

from pyspark.sql import SparkSession

import crowdsense.plans


def find_job(name: str):
    """The job function called ``name`` in one of the plans modules."""
    for info in pkgutil.iter_modules(crowdsense.plans.__path__):
        module = importlib.import_module(f"crowdsense.plans.{info.name}")
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crowdsense", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of showing it")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"crowdsense-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
