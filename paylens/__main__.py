"""Run one job over a landing folder and write its result.

    python -m paylens <job> <landing folder> <output folder> [--master M] [--format F]

``<job>`` is any job of ``paylens.jobs`` (``python -m paylens --list`` prints them).
The result is written with Spark's writer in the chosen format (Parquet by default).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from paylens import jobs
from paylens.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paylens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.root and args.out) or args.job not in job_names():
        parser.print_usage()
        return 2
    spark = build_session(args.master)
    if args.job == "build_marts":
        # Stores its tables under the output folder itself.
        jobs.build_marts(spark, args.root, args.out)
    else:
        getattr(jobs, args.job)(spark, args.root).write.mode("overwrite").format(args.format).save(args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
