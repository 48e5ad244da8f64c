"""The command line: list the standard queries, run one, or turn folders of files into input tables."""

import argparse
import inspect
from collections.abc import Sequence

from marketloom.registry import standard_queries
from marketloom.runtime.session import build_session
from marketloom.sources.landing import read_collections, read_landing
from marketloom.sources.warehouse import get_table_path
from marketloom.sources.workbooks import read_workbooks

FOLDER_READERS = {"landing_lines": read_landing, "crawl_documents": read_collections}


def main(argv: Sequence[str] | None = None) -> None:
    queries = standard_queries()
    args = _build_parser(list(queries)).parse_args(argv)
    if args.command == "list":
        for name, query in queries.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    spark = build_session(args.master)
    if args.command == "ingest":
        df = FOLDER_READERS[args.table](spark, args.folder)
        if args.workbooks:
            workbooks = read_workbooks(spark, args.workbooks)
            workbooks.unreadable.show(truncate=False)
            df = df.unionByName(workbooks.lines())
        df.write.parquet(get_table_path(args.data_dir, args.table))
    elif args.output:
        queries[args.query](spark, args.data_dir).write.parquet(args.output)
    else:
        queries[args.query](spark, args.data_dir).show()


def _build_parser(query_names: list[str]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data-dir", required=True, help="the folder that holds the warehouse tables"
    )
    common_parser.add_argument(
        "--master",
        help="where to run, such as local[8]; by default spark-submit decides",
    )

    parser = argparse.ArgumentParser(prog="marketloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the standard queries")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a standard query"
    )
    run_parser.add_argument(
        "query",
        choices=query_names,
        metavar="query",
        help="a name that the list command shows",
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default its first rows are shown",
    )

    ingest_parser = subparsers.add_parser(
        "ingest",
        parents=[common_parser],
        help="make a new warehouse table from a folder of files",
    )
    ingest_parser.add_argument("table", choices=list(FOLDER_READERS))
    ingest_parser.add_argument(
        "folder", help="the landing area, or the exported collections"
    )
    ingest_parser.add_argument(
        "--workbooks",
        help="a folder tree of Excel files whose sheets join the landing lines",
    )
    return parser


if __name__ == "__main__":
    main()
