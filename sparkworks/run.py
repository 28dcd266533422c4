"""Run one job from the command line.

    python -m sparkworks.run text.word_counts_to_text /data/tables --show 20
    python -m sparkworks.run graph.pagerank /data/tables --output /data/out/pagerank
    python -m sparkworks.run --list

A job is any function ``(spark, base_dir)`` in a module of
``sparkworks.plans``, named ``<module>.<function>``.  With ``--output`` the
result is written as Parquet (failing if the path exists); otherwise the
first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from sparkworks import plans
from sparkworks.session import build_session


def available_jobs() -> dict:
    jobs = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                jobs[f"{info.name}.{name}"] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sparkworks.run", description="Run one sparkworks job.")
    parser.add_argument("job", nargs="?", help="job name, <module>.<function>")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:45s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.base_dir:
        parser.error("base_dir is required")
    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.base_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
