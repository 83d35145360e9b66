"""Run one report from the command line and store its rows.

    python -m eventide REPORT DATA_DIR OUTPUT [--format parquet|json|csv]

``REPORT`` is a job name from ``eventide.jobs`` (for example
``feature_funnel``), ``DATA_DIR`` the folder of input tables, ``OUTPUT`` where
the rows are written (replaced if present). Jobs that store tables of their
own write them under ``spark.checkpoint.dir``. With ``spark-submit`` the
cluster's settings apply.
"""

from __future__ import annotations

import argparse
import inspect

from eventide import jobs
from eventide.session import build_session

# Helpers in ``eventide.jobs`` that are not reports.
NOT_REPORTS = {"log", "funnel_spec", "rules"}


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and name not in NOT_REPORTS and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    names = report_names()
    listing = "\n".join(f"  {n:<26} {(getattr(jobs, n).__doc__ or '').strip().splitlines()[0]}" for n in names)
    parser = argparse.ArgumentParser(
        prog="eventide",
        description=__doc__.split("\n\n")[0],
        epilog="reports:\n" + listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("report", choices=names, metavar="REPORT")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"eventide-{args.report}")
    df = getattr(jobs, args.report)(spark, args.data_dir)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    getattr(writer, args.format)(args.output)


if __name__ == "__main__":
    main()
