"""Run one costlens job from the command line.

    python -m costlens list
    python -m costlens <job> <base_dir> [--out PATH] [--show N] [--master local[8]]

A job is any ``job(spark, base_dir, ...)`` function of ``costlens.plans``
(reports, shop, loads, governance). A load job keeps its table at ``--out``
(a rerun is its incremental run); for other jobs ``--out`` writes the result as
Parquet to PATH. Without it the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from costlens.plans import governance, loads, reports, shop

MODULES = (reports, shop, loads, governance)


def jobs() -> dict:
    """Every runnable job by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m costlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("base_dir", nargs="?", help="folder with one Parquet dataset per raw table")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master, for local runs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing base_dir; try 'list'")
    from costlens.session import build_session
    spark = build_session(args.master, app_name=f"costlens-{args.job}")
    job = available[args.job]
    if args.out and "out_dir" in inspect.signature(job).parameters:
        # a load job maintains its table at --out; running it again is the incremental run
        result = job(spark, args.base_dir, out_dir=args.out)
        print(f"{args.job}: {result.count()} rows stored at {args.out}")
    elif args.out:
        job(spark, args.base_dir).write.mode("overwrite").parquet(args.out)
    else:
        job(spark, args.base_dir).show(args.show, truncate=60)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
