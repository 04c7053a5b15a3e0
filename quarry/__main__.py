"""Run one job over a folder of tables: ``python -m quarry <module.job> <data_dir> [--show N | --out PATH]``.

``module.job`` names a function in ``quarry.plans`` or ``quarry.streaming`` (for example
``petitions.top_certified_employers``). The result is shown, or written as Parquet to
``--out``. Under ``spark-submit`` the session comes from the submit options.
"""

from __future__ import annotations

import argparse
import importlib
import sys

PACKAGES = ("quarry.plans", "quarry.streaming")


def resolve(name: str):
    """The job function for ``module.job``, looked up in the plans, then the streaming jobs."""
    module_name, _, func = name.rpartition(".")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        if hasattr(module, func):
            return getattr(module, func)
    raise SystemExit(f"no job named {name!r} in {', '.join(PACKAGES)}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function, for example petitions.top_certified_employers")
    parser.add_argument("data_dir", help="folder holding one Parquet table per name")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of printing")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"quarry {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
