"""Run one job from the command line and write its result.

    python -m tickforge JOB TABLES_DIR OUTPUT [--format parquet|csv] [--master local[8]] [--set NAME=VALUE ...]

``JOB`` is the name of a job function in ``tickforge.plans`` (for example ``top_volatile``,
``bar_load`` or ``market_report``); ``TABLES_DIR`` holds the input tables as Parquet; the result
is written to ``OUTPUT``, which must not exist yet.  ``folder_load`` takes the folder of YAML files instead, and the
listing as ``--set listing_csv=...``.  ``--set`` passes the job's other parameters, such as
``--set start=2025-01-01`` or ``--set store_dir=/shared/store``; ``--shuffle-partitions`` fits large inputs.
"""

from __future__ import annotations

import argparse
import inspect

from tickforge.plans import bars, dashboard, deliveries, exchange, intraday, loads, store, trends
from tickforge.session import build_session

MODULES = (bars, dashboard, deliveries, exchange, intraday, loads, store, trends)


def available_jobs() -> dict:
    """Public job functions of the plan modules: callables taking (spark, input folder, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:1] == ["spark"] and params[1:2] in (["tables_dir"], ["bars_dir"])):
                found[name] = fn
    return found


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tickforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="parameters")
    args = parser.parse_args(argv)
    known = inspect.signature(jobs[args.job]).parameters
    values = dict(item.partition("=")[::2] for item in args.parameters)
    if unknown := set(values) - set(known):
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    values = {k: int(v) if isinstance(known[k].default, int) else v for k, v in values.items()}
    spark = build_session(f"tickforge-{args.job}", master=args.master, shuffle_partitions=args.shuffle_partitions)
    result = jobs[args.job](spark, args.tables_dir, **values)
    writer = result.write
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
