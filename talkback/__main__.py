"""Run one job from the command line (with spark-submit or python -m).

    python -m talkback <job> <input folder> [--out PATH] [--format parquet|json|csv] [--show N]

The job's result is written to ``--out`` (a new folder) or, without it,
shown.  Spark settings come from spark-submit or spark-defaults.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from talkback.plans import dashboard_jobs, geo_jobs, harvest_jobs, ingest_jobs, model_jobs, quality_jobs, stream_jobs, topic_jobs

MODULES = (harvest_jobs, ingest_jobs, topic_jobs, model_jobs, stream_jobs, geo_jobs, quality_jobs, dashboard_jobs)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plans modules by name (a ``_job`` suffix is dropped)."""
    found: dict[str, Callable] = {}
    for mod in MODULES:
        for name in getattr(mod, "__all__", None) or dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", None) == mod.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                returns = getattr(fn, "__annotations__", {}).get("return")
                required = code.co_argcount - len(fn.__defaults__ or ()) if code is not None else 0
                if code is not None and required == 2 and code.co_varnames[0] == "spark" and returns == "DataFrame":
                    found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write or show its result."""
    registry = jobs()
    parser = argparse.ArgumentParser(prog="talkback", description="Run one comment-sentiment job over a folder of tables.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet (the labelled CSV for train_sentiment_model)")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"talkback-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
