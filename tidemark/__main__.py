"""Run one job from the command line.

    python -m tidemark JOB ROOT [--set NAME=VALUE ...] [--api URL] [--master local[8]] [--show 20] [--save PATH]

``ROOT`` is the folder holding the input tables.  ``--set`` passes a job
option, such as ``--set as_of="2026-10-24 12:00:00" --set days=7`` (whole
numbers are passed as numbers).  The job's result is shown, or saved as
Parquet with ``--save``.  ``python -m tidemark --list`` prints the jobs with
their one-line descriptions.

``--api`` names the rate source that live jobs call, as in ``python -m tidemark
rates_live_ingest ROOT --api https://rates.example --set lake_path=/data/lake
--set bases=EUR,USD --set start=2026-05-01 --set end=2026-10-31``.

A run from the command line counts as a scheduled one: where an ingest could not
store every day, the good days are written, the others listed, and the exit code
is 1.  ``--set strict=0`` returns the lake regardless.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from tidemark.plans import dimension, rates, sessions, streams
from tidemark.runtime import build_session
from tidemark.sources.fetch import HttpTransport, live_calls

MODULES = (sessions, dimension, rates, streams)


def jobs() -> dict:
    """Every public job function: its first two parameters are ``spark, root``."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None, transport: Callable[[str], Callable] = HttpTransport) -> int:
    """Run the job that ``argv`` names; ``transport`` makes the caller for an API address."""
    p = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?")
    p.add_argument("root", nargs="?")
    p.add_argument("--master", default=None)
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--save", default=None)
    p.add_argument("--list", action="store_true")
    p.add_argument("--api", default=None, metavar="URL")
    p.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    args = p.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:38s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.root:
        p.error(f"unknown job {args.job!r} or missing ROOT; see --list")
    accepted = inspect.signature(registry[args.job]).parameters
    options = {"strict": True} if "strict" in accepted else {}
    if args.api is not None:
        if "source" not in accepted:
            p.error(f"{args.job} makes no calls, so --api does not apply")
        options["source"] = live_calls(transport(args.api))
    for item in args.set:
        name, _, value = item.partition("=")
        options[name] = int(value) if value.lstrip("-").isdigit() else value
    spark = build_session(args.master)
    try:
        result = registry[args.job](spark, args.root, **options)
    except (rates.RejectedDaysError, rates.UnfilledDaysError) as missing:
        print(missing, file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
