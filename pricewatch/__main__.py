"""Run one audit job from the command line.

    python -m pricewatch commodity_price_audit --tables /data/audit_tables --out /data/reports/today
    python -m pricewatch reconcile_report --tables /data/audit_tables --out /data/report_csv --format csv

The job's result is written to ``--out`` (Parquet by default; ``csv``
writes a headed CSV, with the report headings for report jobs).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pricewatch import jobs
from pricewatch.operators import reconcile as rc


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pricewatch", description="Run one price-audit job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--tables", required=True, help="folder holding the input Parquet tables")
    parser.add_argument("--out", required=True, help="where to write the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"pricewatch-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.tables)
    if args.format == "csv":
        if set(rc.REPORT_COLUMNS) <= set(df.columns):
            rc.write_report(df, args.out)
        else:
            df.write.mode("overwrite").option("header", True).csv(args.out)
    else:
        df.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
