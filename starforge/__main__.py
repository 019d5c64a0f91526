"""Command-line entry for spark-submit: the monthly refresh and full star builds.

    spark-submit --py-files starforge.zip starforge/__main__.py refresh --data /feed --warehouse /star --month apr16
    spark-submit --py-files starforge.zip starforge/__main__.py star --data /feed --warehouse /star
    spark-submit --py-files starforge.zip starforge/__main__.py checks --warehouse /star --suite checks.json

``spark.checkpoint.dir`` must name storage shared by all executors.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starforge")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="refresh one report month of the star tables")
    r.add_argument("--data", required=True, help="folder of input tables (one Parquet dataset each)")
    r.add_argument("--warehouse", required=True, help="folder of the star tables")
    r.add_argument("--month", required=True, help="month token such as apr16")
    r.add_argument("--raw", help="path template of the month's raw file, with {token}")
    s = sub.add_parser("star", help="build and store all eight star tables")
    s.add_argument("--data", required=True)
    s.add_argument("--warehouse", required=True)
    c = sub.add_parser("checks", help="run a check suite over star tables and fail if a check does")
    checked = c.add_mutually_exclusive_group(required=True)
    checked.add_argument("--data", help="folder of input tables, from which the star is built")
    checked.add_argument("--warehouse", help="folder of stored star tables")
    checked.add_argument("--database", help="catalog database with loaded star tables")
    c.add_argument("--suite", help="JSON file {name: {sql, expected_result}}; default: not-empty checks")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"starforge-{args.command}").getOrCreate()
    if args.command == "refresh":
        from starforge.plans.refresh import refresh_month
        from starforge.sources.readers import month_input_path, period_of_token, read_by_extension

        year, month = period_of_token(args.month)
        raw = None
        if args.raw:
            from starforge.schemas import RAW_ARRIVALS

            raw = read_by_extension(spark, month_input_path(args.raw, year, month), RAW_ARRIVALS)
        refresh_month(spark, args.data, args.warehouse, year, month, raw=raw).show(truncate=False)
    elif args.command == "star":
        from starforge.plans.star import write_star

        write_star(spark, args.data, args.warehouse)
    else:
        from starforge.operators.quality import default_suite, load_suite, require_passed, run_checks
        from starforge.plans.star import read_star, star_with_dates
        from starforge.plans.warehouse import check_loaded
        from starforge.schemas import STAR_TABLES

        suite = load_suite(args.suite) if args.suite else default_suite(STAR_TABLES)
        if args.database:
            report = check_loaded(spark, args.database, suite)
        else:
            report = run_checks(spark, suite, star_with_dates(spark, args.data) if args.data else read_star(spark, args.warehouse))
        report.show(truncate=False)
        require_passed(report)
    return 0


if __name__ == "__main__":
    sys.exit(main())
