"""Runs one job from the command line, for ``spark-submit`` or ``python -m fareway``.

    python -m fareway reports.hourly_kpis /data/tables --show 24
    spark-submit --master yarn -m fareway modeling.build_models_job s3a://bucket/tables --out s3a://bucket/runs/x

The job is ``<module>.<function>`` of ``fareway.plans`` (or ``fareway.streaming``) taking ``(spark, src_dir)``.
Its result is shown, or written as Parquet to ``--out``. The run fails if the result holds a check that did not pass.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from fareway.session import SESSION_DEFAULTS


def resolve(name: str):
    """The job function named ``<module>.<function>`` in fareway.plans or fareway.streaming."""
    module, _, function = name.rpartition(".")
    for package in ("fareway.plans", "fareway.streaming"):
        try:
            return getattr(importlib.import_module(f"{package}.{module}"), function)
        except (ModuleNotFoundError, AttributeError):
            continue
    raise SystemExit(f"no job named {name}")


def main(argv: list[str] | None = None) -> None:
    """Parses the command line, runs the job and shows or writes its result."""
    parser = argparse.ArgumentParser(prog="fareway", description="Run one fareway job.")
    parser.add_argument("job", help="<module>.<function>, e.g. reports.hourly_kpis")
    parser.add_argument("src_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--root", help="warehouse folder of a writing job; the same one on every run keeps its history")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"fareway {args.job}")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = resolve(args.job)(spark, args.src_dir, **({"root": args.root} if args.root else {}))
    checked = "passed" in result.columns
    if checked:
        result = result.cache()  # a row per check
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if checked and not result.where("NOT passed").isEmpty():
        raise SystemExit(f"{args.job}: some checks did not pass")


if __name__ == "__main__":
    main()
