"""Run one job from the command line.

    python -m retailscope list
    python -m retailscope <job> <source_dir> [<output_dir>] [--<option>=<value> ...]

``source_dir`` is a folder of raw parquet tables. With ``output_dir`` the
job's result is written there as parquet (the folder must not exist yet);
without it the first rows are shown. Options are those of the report, such as
``--category=Books --year=2019``, ``--focal="Merchant B"`` or ``--order_ids=o1,o2``. Jobs that write tables of their own
(the sales fact, quarantines, stream folders) put them under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession

from retailscope.plans import experiment_jobs, funnel_jobs, marketplace_jobs, sales_jobs, stream_jobs

MODULES = (sales_jobs, funnel_jobs, experiment_jobs, marketplace_jobs, stream_jobs)


def jobs() -> dict:
    """Every job taking ``(spark, source_dir)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is p.empty and p.kind is not p.VAR_KEYWORD]
            if fn.__module__ == module.__name__ and not name.startswith("_") and [p.name for p in required] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def parse_options(arguments: list[str]) -> dict:
    """``--year=2019`` as a number, ``--order_ids`` as a list, and every other option as text."""
    options = {}
    for argument in arguments:
        name, _, value = argument.removeprefix("--").partition("=")
        options[name] = value.split(",") if name == "order_ids" else int(value) if value.isdecimal() else value
    return options


def main(argv: list[str]) -> int:
    available = jobs()
    options = parse_options([a for a in argv if a.startswith("--") and "=" in a])
    argv = [a for a in argv if not (a.startswith("--") and "=" in a)]
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    if argv[0] == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if argv[0] not in available or len(argv) < 2:
        print(__doc__, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"retailscope-{argv[0]}").getOrCreate()
    result = available[argv[0]](spark, argv[1], **options)
    if len(argv) > 2:
        result.write.mode("errorifexists").parquet(argv[2])
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
