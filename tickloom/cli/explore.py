"""Commands for exploring data: predefined queries, ad hoc SQL and stored tables."""

from argparse import ArgumentParser, Namespace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tickloom.cli.options import add_command, add_location_options
from tickloom.datasets import DATASETS
from tickloom.plans.registry import all_plans
from tickloom.sinks.append import abandoned_writes
from tickloom.sinks.folders import replaced_copies
from tickloom.sinks.manifests import ManifestLog
from tickloom.sinks.tables import read_table_or_parquet, unreferenced_folders
from tickloom.sources.history import read_history
from tickloom.sources.storage import Location


def list_queries() -> None:
    """List the predefined queries with their descriptions."""
    for name, plan in sorted(all_plans().items()):
        print(f"{name:29}{plan.__doc__.splitlines()[0]}")


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query against a data directory."""
    _save_or_show(all_plans()[options.name](spark, options.data), options)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL against the histories, registered as the temporary views 'ticker' and 'kline'."""
    for name, dataset in DATASETS.items():
        if path := getattr(options, f"{name}_history"):
            read_history(spark, path, dataset).createOrReplaceTempView(name)
    _save_or_show(spark.sql(options.statement), options)


def show(spark: SparkSession, options: Namespace) -> None:
    """Show or export the current rows of any job output."""
    try:
        df = read_table_or_parquet(spark, options.path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        print(f"{options.path} holds no rows yet")
    else:
        _save_or_show(df, options)


def unreferenced(spark: SparkSession, options: Namespace) -> None:
    """List the unreferenced directories that earlier runs left in an output. Nothing is deleted."""
    has_manifest = ManifestLog(Location(spark, options.path)).current().number > 0
    for find_unreferenced in (
        [unreferenced_folders] if has_manifest else [abandoned_writes, replaced_copies]
    ):
        for directory in find_unreferenced(spark, options.path):
            print(directory)


def add_commands(subparsers) -> None:
    """Register the data exploration commands with ``subparsers``."""
    add_command(subparsers, "list", list_queries).set_defaults(needs_spark=False)

    parser = _add_output_options(add_command(subparsers, "query", query, "data"))
    parser.add_argument(
        "name", choices=sorted(all_plans()), metavar="NAME", help="see the command list"
    )

    parser = _add_output_options(add_command(subparsers, "sql", sql))
    add_location_options(parser, "ticker_history", "kline_history")
    parser.add_argument("statement")

    _add_output_options(add_command(subparsers, "show", show)).add_argument("path")
    add_command(subparsers, "unreferenced", unreferenced).add_argument("path")


def _add_output_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        metavar="N",
        help="rows to print; default: %(default)s",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to a new Parquet folder instead",
    )
    return parser


def _save_or_show(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=False)
