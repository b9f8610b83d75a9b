"""Credit-risk data jobs for a retail bank, on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from creditloom.catalog import entry_points
from creditloom.cleaning.bank import Bank
from creditloom.plans.build import build_features, build_training_set, load_bank
from creditloom.plans.summaries import table_summary
from creditloom.session import build_session
from creditloom.storage.warehouse import Warehouse
from creditloom.streaming.inbox import read_inbox
from creditloom.streaming.jobs import STREAMS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="creditloom", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparsers.add_parser("list", help="list the queries").set_defaults(run=_list)

    run_parser = subparsers.add_parser(
        "run", help="run one query over a folder of source tables"
    )
    run_parser.add_argument("query", choices=entry_points(), metavar="QUERY")
    run_parser.add_argument("--source", required=True, help="folder of source tables")
    run_parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query, such as target=/data/warehouse or loan_id=5126",
    )
    run_parser.set_defaults(run=_run)

    build_commands = {
        "load": "load and clean extract files into the eight bank tables",
        "features": "derive the ten feature tables from the stored bank tables",
        "build": "go from extract files to the training set",
    }
    for name, help_text in build_commands.items():
        build_parser = subparsers.add_parser(name, help=help_text)
        if name != "features":
            build_parser.add_argument(
                "--extracts", required=True, help="folder of delimited files"
            )
        build_parser.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
        build_parser.add_argument(
            "--resume", action="store_true", help="keep what a stopped run finished"
        )
        build_parser.add_argument(
            "--database", help="also publish the tables in Spark's catalog"
        )
        build_parser.set_defaults(run=_build)

    follow_parser = subparsers.add_parser(
        "follow", help="run a stream over the files in an inbox"
    )
    follow_parser.add_argument("stream", choices=STREAMS)
    follow_parser.add_argument(
        "--inbox", required=True, help="folder that Parquet files arrive in"
    )
    follow_parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    follow_parser.add_argument(
        "--interval", help="keep running, with a batch every '5 minutes', say"
    )
    follow_parser.add_argument("--files-per-batch", type=int, default=1000)
    follow_parser.set_defaults(run=_follow)
    return parser


def _list(_arguments: argparse.Namespace) -> None:
    for name, query in entry_points().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    query = entry_points()[arguments.query]
    parameters = _parameters(query, arguments.set)
    result = query(build_session(arguments.local), arguments.source, **parameters)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _build(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(arguments.local), arguments.warehouse)
    if arguments.command == "load":
        load_bank(arguments.extracts, warehouse, resume=arguments.resume)
    elif arguments.command == "features":
        build_features(
            Bank.from_warehouse(warehouse), warehouse, resume=arguments.resume
        )
    else:
        build_training_set(arguments.extracts, warehouse, resume=arguments.resume)
    if arguments.database:
        warehouse.register(arguments.database)
    tables = warehouse.tables()
    table_summary(warehouse, tables).show(len(tables))


def _follow(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(arguments.local), arguments.warehouse)
    stream = STREAMS[arguments.stream]
    input_df = read_inbox(
        warehouse.spark, arguments.inbox, stream.reads, arguments.files_per_batch
    )
    bank = Bank.from_warehouse(warehouse)
    stream.start(input_df, bank, warehouse, arguments.interval).awaitTermination()
    stream.result(warehouse).show()


def _parameters(
    query: Callable[..., DataFrame], overrides: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` overrides, casting each to the type of the parameter's default."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.default is not parameter.empty
    }
    parameters = {}
    for name, _, value in (override.partition("=") for override in overrides):
        if name not in defaults:
            raise SystemExit(
                f"{query.__name__} has no parameter {name}; it has {list(defaults)}."
            )
        parameters[name] = (
            value if defaults[name] is None else type(defaults[name])(value)
        )
    return parameters
