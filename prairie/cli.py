"""Command line: run a file-to-file job.

    python -m prairie provider-ratios CLAIMS POPULATION OUT [--box-out BOX]
    python -m prairie state-count CLAIMS OUT [--state CA]
    python -m prairie name-prefix CLAIMS OUT [--prefix A]
    python -m prairie valid-checkups CLAIMS OUT
    python -m prairie validate-claims CLAIMS VALID_OUT QUARANTINE_OUT
    python -m prairie treatment-table CLAIMS [--table prov_treatment] [--path PATH]
    python -m prairie tornado-report OUT (--year YEAR=PATH ... | --input PATH ...)
    python -m prairie tornado-compare OUT --year 2000=PATH --year 1980=PATH
    python -m prairie land-claims INPUT OUT

Input paths may be files, folders or globs (quote globs). The session comes
from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings
apply.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from prairie.jobs import files


def _years(pairs: list[str]) -> dict[int, list[str]]:
    out: dict[int, list[str]] = {}
    for pair in pairs:
        year, _, path = pair.partition("=")
        if not path:
            raise SystemExit(f"--year expects YEAR=PATH, not {pair!r}")
        out.setdefault(int(year), []).append(path)
    return out


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="prairie", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("provider-ratios", help="seniors per provider by state and group")
    p.add_argument("claims")
    p.add_argument("population")
    p.add_argument("out")
    p.add_argument("--box-out")
    p.add_argument("--on-short", default="keep", choices=["keep", "fail", "drop"])
    p.add_argument("--single-file", action="store_true")

    p = sub.add_parser("state-count", help="claim rows of one state")
    p.add_argument("claims")
    p.add_argument("out")
    p.add_argument("--state", default="CA")
    p.add_argument("--on-short", default="keep", choices=["keep", "fail", "drop"])

    p = sub.add_parser("name-prefix", help="claim lines whose name starts with a prefix")
    p.add_argument("claims")
    p.add_argument("out")
    p.add_argument("--prefix", default="A")
    p.add_argument("--single-file", action="store_true")

    p = sub.add_parser("valid-checkups", help="valid checkup claims")
    p.add_argument("claims")
    p.add_argument("out")
    p.add_argument("--on-short", default="keep", choices=["keep", "fail", "drop"])
    p.add_argument("--single-file", action="store_true")

    p = sub.add_parser("validate-claims", help="valid and quarantined claim rows")
    p.add_argument("claims")
    p.add_argument("valid_out")
    p.add_argument("quarantine_out")
    p.add_argument("--on-short", default="keep", choices=["keep", "fail", "drop"])

    p = sub.add_parser("treatment-table", help="catalog table of provider treatments")
    p.add_argument("claims")
    p.add_argument("--table", default="prov_treatment")
    p.add_argument("--path")
    p.add_argument("--on-short", default="keep", choices=["keep", "fail", "drop"])

    p = sub.add_parser("tornado-report", help="top states and histogram per year")
    p.add_argument("out")
    p.add_argument("--year", action="append", default=[], metavar="YEAR=PATH")
    p.add_argument("--input", action="append", default=[], metavar="PATH")

    p = sub.add_parser("tornado-compare", help="summary and box statistics per year")
    p.add_argument("out")
    p.add_argument("--year", action="append", required=True, metavar="YEAR=PATH")

    p = sub.add_parser("land-claims", help="land claim text as Parquet")
    p.add_argument("input")
    p.add_argument("out")
    return parser


def run(args: argparse.Namespace, spark: SparkSession) -> object:
    cmd = args.command
    if cmd == "provider-ratios":
        box = files.provider_ratios(spark, args.claims, args.population, args.out,
                                    box_out=args.box_out, on_short=args.on_short,
                                    single_file=args.single_file)
        box.show(truncate=False)
        return box
    if cmd == "state-count":
        n = files.state_claim_count(spark, args.claims, args.out, args.state, args.on_short)
        print(f"total_cnt\t{n}")
        return n
    if cmd == "name-prefix":
        n = files.name_prefix_export(spark, args.claims, args.out, args.prefix, args.single_file)
        print(f"rows_written\t{n}")
        return n
    if cmd == "valid-checkups":
        n = files.valid_checkups_export(spark, args.claims, args.out, args.on_short,
                                        args.single_file)
        print(f"rows_written\t{n}")
        return n
    if cmd == "validate-claims":
        counts = files.validate_claims(spark, args.claims, args.valid_out, args.quarantine_out,
                                       args.on_short)
        print(f"valid\t{counts['valid']}\nquarantined\t{counts['quarantined']}")
        return counts
    if cmd == "treatment-table":
        report = files.provider_treatment_table(spark, args.claims, args.table, args.path,
                                                args.on_short)
        print("tables\t" + ",".join(report["tables"]))
        print(f"total_cnt\t{report['total_cnt']}")
        for row in report["preview"]:
            print("\t".join("" if v is None else str(v) for v in row))
        return report
    if cmd == "tornado-report":
        if bool(args.year) == bool(args.input):
            raise SystemExit("give either --year YEAR=PATH or --input PATH")
        inputs = _years(args.year) if args.year else args.input
        short = files.tornado_report(spark, inputs, args.out)
        short.where("n_short > 0").show(truncate=False)
        return short
    if cmd == "tornado-compare":
        files.tornado_year_comparison(spark, _years(args.year), args.out)
        return None
    if cmd == "land-claims":
        short = files.claims_landing(spark, args.input, args.out)
        short.where("n_short > 0").show(truncate=False)
        return short
    raise SystemExit(f"unknown command {cmd}")


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"prairie {args.command}").getOrCreate()
    try:
        run(args, spark)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
