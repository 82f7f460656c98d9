"""Run one job over an input folder and write its result.

    python -m netkpi weekly_report /data/kpi /data/out/weekly_report
    spark-submit netkpi/__main__.py kpi_panels_all_cities /data/kpi /data/out/panels --format json
    python -m netkpi kpi_panels /data/kpi /data/out/jeddah --city Jeddah --technology 3G --technology 4G

The input folder holds sites.parquet, complaints.parquet, outages.parquet and
availability.parquet. The session comes from the launcher's configuration; set
spark.checkpoint.dir for jobs that keep stored tables.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def available_jobs() -> dict:
    import netkpi.jobs as jobs

    return {
        name: function
        for name, function in inspect.getmembers(jobs, inspect.isfunction)
        if function.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="netkpi", description="Run a netkpi job and write its result.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("input", help="folder holding the four input tables as <name>.parquet")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    parser.add_argument("--city", help="city of jobs that work on one city's slice of the report")
    parser.add_argument("--technology", action="append", dest="techs", help="technology of that slice; may be repeated")
    args = parser.parse_args(argv)
    chosen = {name: value for name in ("city", "techs") if (value := getattr(args, name)) is not None}
    if unknown := chosen.keys() - inspect.signature(jobs[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"netkpi-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.input, **chosen)
    writer = result.write.mode(args.mode).format(args.format)
    if args.format == "json":
        writer = writer.option("ignoreNullFields", "false")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
