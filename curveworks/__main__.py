"""Run one curveworks job from the command line.

    python -m curveworks JOB TABLES OUTPUT [--format parquet] [--master local[8]]

JOB is any job of :mod:`curveworks.jobs` (``python -m curveworks --list``
prints them), TABLES the folder holding the stored tables, OUTPUT where the
result is written (replaced if present).
"""

from __future__ import annotations

import argparse
import inspect
import sys

FORMATS = ("parquet", "csv", "json", "orc")


def job_names() -> list[str]:
    from curveworks import jobs

    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m curveworks", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=FORMATS)
    parser.add_argument("--master", default=None, help="Spark master; default: the one spark-submit gives")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("JOB, TABLES and OUTPUT are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")

    from curveworks import jobs
    from curveworks.session import build_session

    spark = build_session(args.master, app_name=f"curveworks-{args.job}")
    df = getattr(jobs, args.job)(spark, args.tables)
    writer = df.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
