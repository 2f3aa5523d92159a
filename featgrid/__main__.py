"""Run a packaged job from the command line.

    python -m featgrid list
    python -m featgrid run offer_feature_matrix --tables DIR [--out DIR] [--write PATH] [--master local[8]]
    python -m featgrid run declared_feature_extract --tables DIR --declaration features.json [--table sales.csv --id customer,store]

``--tables`` is the folder holding ``purchases.parquet``, ``offer_history.parquet``,
``offers.parquet`` and ``feature_lines.parquet``. Jobs that save files write them
under ``--out`` (or ``spark.featgrid.output.dir``, else beside the checkpoints).
``--format csv`` reads the tables from headered ``.csv`` files or folders instead.
``--write`` stores the job's result as Parquet; otherwise a sample is printed.
"""

from __future__ import annotations

import argparse
import sys

from featgrid.jobs import JOBS
from featgrid.session import build_session
from featgrid.sources.tables import FORMAT_CONF


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="featgrid")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    run.add_argument("--write")
    run.add_argument("--master")
    run.add_argument("--checkpoint-dir")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--declaration", help="JSON declaration file for declared_feature_extract")
    run.add_argument("--table", help="file or folder in --tables that declared_feature_extract reads, ending in .parquet or .csv")
    run.add_argument("--id", default="id", help="its id column, or several separated by commas")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, conf=conf)
    if args.out:
        spark.conf.set("spark.featgrid.output.dir", args.out)
    spark.conf.set(FORMAT_CONF, args.format)
    if args.declaration:
        if args.job != "declared_feature_extract":
            parser.error("--declaration applies to declared_feature_extract only")
        with open(args.declaration) as src:
            result = JOBS[args.job](spark, args.tables, declaration=src.read(), id_col=args.id.split(","), table=args.table)
    else:
        result = JOBS[args.job](spark, args.tables)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
