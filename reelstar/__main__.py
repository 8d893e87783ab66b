"""Command line: run the warehouse jobs.

    python -m reelstar import --files <folder> --out <folder>
    python -m reelstar stage  --inputs <folder> --out <folder>
    python -m reelstar load   --inputs <folder> --out <folder>
    python -m reelstar answer --warehouse <folder> [--question NAME]
    python -m reelstar browse --warehouse <folder> [--sort rating|title|release_date] [--ascending]
                              [--years 1990 2010] [--rating 3.0 4.5] [--age-limit PG ...]
                              [--genre Drama ...] [--keyword ...] [--director ...]
    python -m reelstar options --warehouse <folder>
    python -m reelstar append --warehouse <folder> --docs <folder>
    python -m reelstar audit --warehouse <folder>
    python -m reelstar truncate --warehouse <folder>

``import`` turns JSON and CSV files into the inputs of the load.
``load`` stages the inputs, builds and writes the star schema, fails when a
table's row count differs from its source, and stores the movie overview.
``answer`` answers the questions from the star tables, or from stored answers
while those tables are unchanged. ``browse`` reads the stored overview and
``options`` lists the values its filters can take. ``append`` adds the ratings
of documents that arrived in a folder since the last call; a new ``load``
replaces them, so its inputs have to hold those documents too. ``audit`` counts
key violations and ``truncate`` empties the star tables.

The session comes from ``SparkSession.builder`` and so from the usual ``spark-submit`` options; ``spark.checkpoint.dir`` must name a
folder all executors share.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="reelstar", description="movie-ratings star-schema warehouse")
    sub = p.add_subparsers(dest="command", required=True)
    i = sub.add_parser("import")
    i.add_argument("--files", required=True, help="folder holding rating_docs.json, movies.csv, credits.csv and users.csv")
    i.add_argument("--out", required=True, help="folder for the <table>.parquet inputs")
    for name in ("stage", "load"):
        s = sub.add_parser(name)
        s.add_argument("--inputs", required=True, help="folder holding <table>.parquet inputs")
        s.add_argument("--out", required=True, help="output folder")
    for name in ("options", "audit", "truncate"):
        sub.add_parser(name).add_argument("--warehouse", required=True)
    d = sub.add_parser("append")
    d.add_argument("--warehouse", required=True)
    d.add_argument("--docs", required=True, help="folder where documents arrive as Parquet files")
    a = sub.add_parser("answer")
    a.add_argument("--warehouse", required=True)
    a.add_argument("--question", default=None)
    b = sub.add_parser("browse")
    b.add_argument("--warehouse", required=True)
    b.add_argument("--sort", default="rating", choices=("rating", "title", "release_date"))
    b.add_argument("--ascending", action="store_true")
    b.add_argument("--years", nargs=2, type=int)
    b.add_argument("--rating", nargs=2, type=float)
    b.add_argument("--age-limit", nargs="*", default=())
    b.add_argument("--genre", nargs="*", default=())
    b.add_argument("--keyword", nargs="*", default=())
    b.add_argument("--director", nargs="*", default=())
    b.add_argument("--limit", type=int, default=50)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"reelstar-{args.command}").getOrCreate()
    from reelstar.plans import browse, staging
    from reelstar.plans.warehouse import Warehouse
    from reelstar.sources import import_raw_files
    from reelstar.streaming.docs import append_fact_stream

    if args.command == "import":
        import_raw_files(spark, args.files, args.out)
        return 0
    if args.command == "stage":
        staging.run_staging(spark, args.inputs, args.out).show()
        return 0
    warehouse = Warehouse(spark, (args.out if args.command == "load" else args.warehouse).rstrip("/"))
    if args.command == "load":
        warehouse.load(args.inputs).show()
    elif args.command == "append":
        append_fact_stream(spark, args.docs, warehouse.folder, f"{warehouse.folder}/checkpoints/documents")
        browse.store_overview(warehouse.tables, warehouse.folder)
    elif args.command == "truncate":
        warehouse.truncate().show()
    elif args.command == "audit":
        warehouse.audit().show(100, truncate=False)
    elif args.command == "options":
        for found in warehouse.options():
            found = found.orderBy(found.columns[0])
            print(*found.columns, sep="\t")
            for row in found.toLocalIterator():
                print(*row, sep="\t")
            print()
    elif args.command == "answer":
        found, _ = warehouse.ask()
        found.where(F.col("question") == args.question if args.question else F.lit(True)).show(truncate=False)
    elif args.command == "browse":
        spec = browse.BrowseSpec(
            years=tuple(args.years) if args.years else None,
            rating=tuple(args.rating) if args.rating else None,
            age_limits=tuple(args.age_limit), directors=tuple(args.director),
            genres=tuple(args.genre), keywords=tuple(args.keyword),
            sort_by=args.sort, ascending=args.ascending, limit=args.limit,
        )
        warehouse.browse(spec).show(args.limit, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
