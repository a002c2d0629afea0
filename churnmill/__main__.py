"""Command-line interface: ``python -m churnmill`` with ``lifecycle``, ``reproduce`` or ``query``."""

import argparse
import importlib
import json
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from churnmill.models.settings import BASELINE_SETTINGS
from churnmill.plans.lifecycle import STAGES, Lifecycle
from churnmill.plans.preparation import TRAINING_TABLE
from churnmill.plans.reproduction import reproduce_run
from churnmill.schema import CUSTOMER_SCHEMA, PRODUCTION_MODEL
from churnmill.session import build_session
from churnmill.sources.registry import Registry
from churnmill.sources.workspace import Workspace


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments. The result's ``run`` attribute is the subcommand handler."""
    parser = argparse.ArgumentParser(
        prog="churnmill", description="Customer churn modelling on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default whatever spark-submit provides"
    )
    commands = parser.add_subparsers(required=True)

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--workspace", required=True, help="shared folder for all tables and logs"
    )
    common.add_argument(
        "--request", required=True, help="name of this run; repeat it to resume"
    )
    common.add_argument(
        "--database", default="churn", help="catalog database that names the tables"
    )

    lifecycle = commands.add_parser(
        "lifecycle",
        parents=[common],
        help="prepare, train, register, validate and score",
    )
    lifecycle.add_argument(
        "--extracts", help="folder of CSV files, or a .parquet table of their lines"
    )
    lifecycle.add_argument(
        "--by-header",
        action="store_true",
        help="match fields by header name, not by position",
    )
    lifecycle.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    lifecycle.add_argument("--model", default=PRODUCTION_MODEL)
    lifecycle.add_argument(
        "--settings", type=json.loads, default={}, help="JSON changes to the baseline"
    )
    lifecycle.add_argument(
        "--strict", action="store_true", help="fail if the Challenger is refused"
    )
    lifecycle.set_defaults(run=_run_lifecycle)

    reproduce = commands.add_parser(
        "reproduce", parents=[common], help="rebuild a run's model and compare the two"
    )
    reproduce.add_argument("run_id", type=int)
    reproduce.set_defaults(run=_run_reproduction)

    query = commands.add_parser(
        "query", help="run one of churnmill.queries over a folder of tables"
    )
    query.add_argument("name", help="module and function, such as evaluation.roc_auc")
    query.add_argument(
        "data_dir", help="folder with one <table>.parquet per input table"
    )
    query.add_argument(
        "--output", help="new folder for the result as Parquet; by default it is shown"
    )
    query.set_defaults(run=_run_query)
    return parser.parse_args(argv)


def _run_lifecycle(spark: SparkSession, arguments: argparse.Namespace) -> None:
    Lifecycle(
        Registry(Workspace(spark, arguments.workspace, arguments.database)),
        arguments.request,
        arguments.extracts,
        replace(BASELINE_SETTINGS, **arguments.settings),
        model_name=arguments.model,
        strict=arguments.strict,
        declared_schema=CUSTOMER_SCHEMA if arguments.by_header else None,
    ).run(arguments.stages)


def _run_reproduction(spark: SparkSession, arguments: argparse.Namespace) -> None:
    workspace = Workspace(spark, arguments.workspace, arguments.database)
    result = reproduce_run(
        Registry(workspace),
        workspace.table(TRAINING_TABLE),
        arguments.run_id,
        arguments.request,
    )
    if not result.agrees:
        raise SystemExit(
            f"The repeat {result.run_id} scores differently from run {arguments.run_id}."
        )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    module_name, _, function_name = arguments.name.partition(".")
    query = getattr(
        importlib.import_module(f"churnmill.queries.{module_name}"), function_name
    )
    result = query(spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in a Spark session with the recommended settings."""
    arguments = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("churnmill").setLevel(logging.INFO)
    arguments.run(build_session(arguments.master), arguments)


if __name__ == "__main__":
    main()
