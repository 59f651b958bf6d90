"""Run one job from the command line and write its result as Parquet.

    python -m railspark travel_revenue /data/rail /data/out/travel_revenue
    python -m railspark user_tickets /data/rail /data/out/tickets --set email=someone@example.com
    python -m railspark buy_tickets /data/rail /data/out/outcomes --set target=/data/batches/0701
    python -m railspark --list

Parameters of a job are given as ``--set name=value``; ``target`` is the folder for the tables
that a job writes, where a repeated run finds them.
The job reads the tables below the given folder; its result is written to the
output folder, which must not exist unless ``--overwrite`` is given.  Session
settings come from the usual Spark configuration (``spark-submit --conf ...``
or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from railspark import jobs


def available_jobs() -> dict:
    """Public functions of ``railspark.jobs`` taking (spark, root) and optional parameters."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
            found[name] = fn
    return found


def describe(name: str, fn) -> str:
    """First docstring line of the job, or of the plan function it runs."""
    from railspark.plans import (
        approx, booking, changes, generate, history, journeys, lookups, maintenance, quality, reports, sales,
        search, suggestions, validation,
    )
    from railspark.streaming import streams

    candidates = [fn] + [getattr(m, name, None) for m in (
        reports, sales, lookups, search, journeys, suggestions, history, validation, quality, booking, changes, maintenance, generate,
        approx)]
    candidates.append(getattr(streams, "run_" + name.removesuffix("_stream"), None))
    for candidate in candidates:
        if callable(candidate) and candidate.__doc__:
            return candidate.__doc__.strip().splitlines()[0]
    return ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m railspark", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--overwrite", action="store_true",
                        help="replace the output folder if it exists")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="parameters",
                        help="a parameter of the job")
    args = parser.parse_args(argv)
    runnable = available_jobs()
    if args.list:
        width = max(len(n) for n in runnable)
        print("\n".join(f"{n:<{width}}  {describe(n, runnable[n])}" for n in sorted(runnable)))
        return 0
    if not (args.job and args.root and args.output):
        parser.error("job, root and output are required")
    if args.job not in runnable:
        parser.error(f"unknown job {args.job!r}; see --list")
    parameters = dict(p.partition("=")[::2] for p in args.parameters)
    known = list(inspect.signature(runnable[args.job]).parameters)[2:]
    if unknown := set(parameters) - set(known):
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}; it takes: {', '.join(known) or 'none'}")
    from railspark.session import build_session

    spark = build_session(app_name=f"railspark-{args.job}")
    mode = "overwrite" if args.overwrite else "errorifexists"
    runnable[args.job](spark, args.root, **parameters).write.mode(mode).parquet(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
