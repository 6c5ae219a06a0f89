"""Run a corpus query on a data directory, then show the first rows or write the full result."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from skyledger.catalog import is_query, get_job_description
from skyledger.llm import queries
from skyledger.session import build_session, get_local_mode_settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query. Invalid arguments are rejected before Spark starts."""
    parser = ArgumentParser(prog="python -m skyledger.llm", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, is_query):
        subparser = subparsers.add_parser(
            name,
            help=get_job_description(query),
            description=get_job_description(query),
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder with each table as NAME.parquet"
        )
        subparser.add_argument(
            "--save-to", help="new folder for the whole result, as Parquet"
        )
    args = parser.parse_args(argv)

    cores = args.local
    session_args = (f"local[{cores}]", get_local_mode_settings(cores)) if cores else ()
    result_df = args.query(build_session(*session_args), args.data)
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
