"""Run the jobs and reports of a trade lakehouse.

Each lakehouse option can also be set in the environment: --bronze-path as TICKSTRATA_BRONZE_PATH, and so on.
"""

import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickstrata.cli import jobs, reports
from tickstrata.errors import MissingTableError
from tickstrata.lakehouse import STORAGE_AREAS, Lakehouse
from tickstrata.layers import silver
from tickstrata.session import session_builder
from tickstrata.sources.topic import KafkaTopic

log = logging.getLogger("tickstrata")

_KEYS = {"trade_id": silver.TRADE_KEY, "symbol_and_trade_id": silver.SYMBOL_KEY}
_PRECEDENCES = {"log_time": silver.BY_LOG_TIME, "ingestion": silver.BY_INGESTION}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status: 1 if a mart run failed its checks, 2 if a table is missing."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or session_builder(f"tickstrata {options.command}").getOrCreate()
    try:
        return options.run(_create_lakehouse(spark, options), options) or 0
    except MissingTableError as error:
        log.error(error)
        return 2


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tickstrata",
        description=__doc__,
        formatter_class=RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    parent_parser = _build_lakehouse_parser()

    def add_command(name: str, handler: jobs.Command) -> ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[parent_parser],
        )
        command.set_defaults(run=handler)
        return command

    jobs.register_commands(add_command)
    reports.declare(add_command)
    return parser


def _build_lakehouse_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    group = parser.add_argument_group("lakehouse options")

    def add_option(
        name: str, help_text: str, default: str | None = None, **kwargs
    ) -> None:
        env_var = "TICKSTRATA_" + name.upper().replace("-", "_")
        group.add_argument(
            f"--{name}",
            help=help_text,
            default=os.environ.get(env_var, default),
            **kwargs,
        )

    add_option("root", "the folder that holds all areas (default: %(default)s)", "data")
    for area in STORAGE_AREAS:
        add_option(f"{area}-path", f"use this instead of ROOT/{area}", metavar="PATH")
    add_option(
        "kafka-servers", "use these brokers instead of a topic folder", metavar="HOSTS"
    )
    add_option(
        "kafka-topic",
        "the topic on those brokers (default: %(default)s)",
        "trades",
        metavar="NAME",
    )
    add_option(
        "key",
        "what identifies a trade (default: %(default)s)",
        "trade_id",
        choices=_KEYS,
    )
    add_option(
        "precedence",
        "what makes a delivery the latest (default: %(default)s)",
        "log_time",
        choices=_PRECEDENCES,
    )
    return parser


def _create_lakehouse(spark: SparkSession, options: Namespace) -> Lakehouse:
    paths = {
        area: path
        for area in STORAGE_AREAS
        if (path := getattr(options, f"{area}_path"))
    }
    topic = (
        KafkaTopic(options.kafka_servers, options.kafka_topic)
        if options.kafka_servers
        else None
    )
    return Lakehouse(
        spark,
        options.root,
        paths,
        topic,
        _KEYS[options.key],
        _PRECEDENCES[options.precedence],
    )
