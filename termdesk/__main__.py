"""Run one job from the command line.

    python -m termdesk JOB FOLDER [--out PATH] [--show N]

JOB is a function of ``termdesk.jobs`` (for example ``sla_compliance_before``), FOLDER
holds one Parquet file per table. With ``--out`` the result is written as Parquet;
otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from termdesk import jobs
from termdesk.session import local_session


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction) if not n.startswith("_") and f.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m termdesk", description="Run one service-desk job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding one Parquet file per table")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default="local[*]", help="Spark master when no session is running")
    args = parser.parse_args(argv)
    spark = local_session(args.master)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
