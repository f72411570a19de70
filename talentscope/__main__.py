"""Run one job from the command line and write its result.

    python -m talentscope users.user_scores /data/archive /data/out/user_scores [--format csv]

The job is ``<plans module>.<function>`` from ``talentscope.plans``; it reads the tables of
the data folder and its result is written to the output path (Parquet by default).  Jobs that score
take other months (``--months 202401 202412``) and other weights, tiers or keywords (``--config
settings.json``, see ``ScoringConfig.from_json``).
"""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
from pathlib import Path

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="talentscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plans module and function, e.g. users.user_scores")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("out", help="output path for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="run locally with this many cores, e.g. 8")
    parser.add_argument("--config", default=None, help="JSON file with scoring settings that differ from the defaults")
    parser.add_argument("--months", nargs=2, default=None, metavar=("FIRST", "LAST"), help="months to score, as yyyyMM")
    args = parser.parse_args(argv)
    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"talentscope.plans.{module_name}"), func_name)
    settings = {}
    if args.config or args.months:
        if "config" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no scoring settings")
        config = ScoringConfig.from_json(Path(args.config).read_text("utf-8")) if args.config else DEFAULT_CONFIG
        if args.months:
            config = dataclasses.replace(config, month_start=args.months[0], month_end=args.months[1])
        settings["config"] = config
    if args.master:
        spark = local_session(cores=args.master)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"talentscope {args.job}").getOrCreate()
    writer = job(spark, args.data_dir, **settings).write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        getattr(writer, args.format)(args.out)


if __name__ == "__main__":
    main()
