"""Run one job from the command line.

    python -m cellarflow <job> <snapshot folder> [--as-of YYYY-MM-DD] [--out PATH] [--format parquet|csv]

Without ``--out`` the first rows are printed; with it the result is written
(overwriting ``PATH``).  ``python -m cellarflow --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect

from cellarflow import jobs
from cellarflow.session import build_session
from cellarflow.sources.sinks import write_table


def job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
        and list(inspect.signature(f).parameters)[:2] == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cellarflow", description="Run one cellarflow job over a snapshot folder.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.root:
        parser.error(f"unknown job {args.job!r} or missing snapshot folder; see --list")
    fn = getattr(jobs, args.job)
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    spark = build_session()
    result = fn(spark, args.root, **kwargs)
    if args.out:
        write_table(result, args.out, args.format)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
