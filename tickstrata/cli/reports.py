"""Read-only CLI commands."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame

from tickstrata.cli.jobs import AddCommand, Command
from tickstrata.lakehouse import Lakehouse
from tickstrata.layers import bronze, feed, gold_reports, silver_reports
from tickstrata.plans import catalog


def declare(add_command: AddCommand) -> None:
    """Register this module's commands and their options."""

    def add_report_command(
        name: str, handler: Command, supports_output: bool = True
    ) -> ArgumentParser:
        command = add_command(name, handler)
        command.add_argument(
            "--rows", type=int, default=20, help="rows to print (default: %(default)s)"
        )
        command.set_defaults(output=None)
        if supports_output:
            command.add_argument(
                "--output",
                metavar="PATH",
                help="write all rows to this new Parquet folder instead",
            )
        return command

    add_report_command("peek", peek)
    add_report_command("inspect-bronze", inspect_bronze, supports_output=False)
    add_report_command("inspect-silver", inspect_silver, supports_output=False)
    add_report_command("inspect-gold", inspect_gold, supports_output=False)
    add_report_command("history", history).add_argument("table")

    command = add_report_command("read", read)
    command.add_argument(
        "table", help="such as silver, top_trades, mart_hourly_volume or live/ticker"
    )
    command.add_argument("--version", type=int, help="default: the newest")

    command = add_report_command("diff", diff)
    command.add_argument("old", type=int)
    command.add_argument("new", type=int, nargs="?", help="default: the newest")

    command = add_command("expired", expired)
    command.add_argument("table")
    command.add_argument(
        "--keep",
        type=int,
        required=True,
        metavar="N",
        help="versions that must stay readable",
    )
    command.add_argument(
        "--since",
        type=int,
        default=0,
        metavar="VERSION",
        help="skip the versions before this one",
    )

    add_report_command("sql", sql).add_argument("statement")

    add_command("plans", list_plans)
    command = add_report_command("plan", plan)
    command.add_argument(
        "name", choices=catalog(), metavar="NAME", help="see the command 'plans'"
    )
    command.add_argument(
        "data_dir",
        nargs="?",
        help="a folder of recorded tables (default: the lakehouse)",
    )


def peek(lake: Lakehouse, options: Namespace) -> None:
    """List the trades in the topic without committing offsets."""
    trades = feed.preview_trades(lake.topic.read(lake.spark))
    _write_or_show(trades, options)
    print(f"{trades.count()} trades")


def inspect_bronze(lake: Lakehouse, options: Namespace) -> None:
    """Show Bronze's schema, row count, sample rows and latest appends."""
    bronze_df = lake.bronze.read()
    bronze_df.printSchema()
    _write_or_show(bronze.sample_report(bronze_df), options)
    _write_or_show(bronze.get_append_history(bronze_df), options)


def inspect_silver(lake: Lakehouse, options: Namespace) -> None:
    """Show Silver's schema, trades per symbol, latest trades and latest commits."""
    trades = lake.silver.read()
    trades.printSchema()
    _write_or_show(silver_reports.symbol_report(trades), options)
    _write_or_show(silver_reports.latest_trades(trades), options)
    _write_or_show(silver_reports.merge_history(lake.silver), options)


def inspect_gold(lake: Lakehouse, options: Namespace) -> None:
    """Show Gold's latest per-minute totals, symbol totals and largest trades."""
    for section in gold_reports.build_highlight_sections(lake.gold):
        _write_or_show(section.orderBy("position"), options)


def history(lake: Lakehouse, options: Namespace) -> None:
    """List a table's latest versions."""
    _write_or_show(lake.table(options.table).history(options.rows), options)


def read(lake: Lakehouse, options: Namespace) -> None:
    """Read the latest version of a table, or time travel to an earlier one."""
    _write_or_show(lake.table(options.table).read(options.version), options)


def diff(lake: Lakehouse, options: Namespace) -> None:
    """List the trades that were inserted or updated between two versions of Silver."""
    _write_or_show(
        silver_reports.version_diff(lake.silver, options.old, options.new), options
    )


def expired(lake: Lakehouse, options: Namespace) -> None:
    """List the folders referenced only by a table's expired versions. Nothing is deleted."""
    for folder in lake.table(options.table).expired_folders(
        options.keep, options.since
    ):
        print(folder)


def sql(lake: Lakehouse, options: Namespace) -> None:
    """Run Spark SQL over Silver, Gold, the staging views and the marts."""
    lake.register_views()
    _write_or_show(lake.spark.sql(options.statement), options)


def list_plans(lake: Lakehouse, options: Namespace) -> None:
    """List the audits, analyses and drills that the 'plan' command can run."""
    for name, plan_fn in catalog().items():
        print(f"{name:<28} {plan_fn.__doc__.splitlines()[0]}")


def plan(lake: Lakehouse, options: Namespace) -> None:
    """Run an audit, analysis or drill against the lakehouse root or a folder of recorded tables."""
    _write_or_show(
        catalog()[options.name](lake.spark, options.data_dir or options.root), options
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)
