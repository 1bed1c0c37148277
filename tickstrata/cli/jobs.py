"""CLI commands that write data: streaming jobs, refreshes and table maintenance."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable
from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickstrata.functions.time import SECOND
from tickstrata.lakehouse import Lakehouse
from tickstrata.layers import feed, gold_updates, maintenance, repair, silver
from tickstrata.layers.gold import GOLD_TABLES, METRICS, REVENUE
from tickstrata.layers.publishing import CatalogPublisher
from tickstrata.quality.gate import GateReport
from tickstrata.schemas import FEED_FRAME, SUBSCRIPTION
from tickstrata.sources.files import Folder
from tickstrata.sources.parquet import stream_parquet
from tickstrata.streaming import closed_minutes, live_market, monitors, runner
from tickstrata.streaming.runner import (
    INGEST_INTERVAL,
    MERGE_INTERVAL,
    NO_PAUSE,
    ONCE,
    STATE_PARTITIONS,
)
from tickstrata.tables.table import TARGET_FILE_BYTES, Table

log = logging.getLogger(__name__)

Command = Callable[[Lakehouse, Namespace], int | None]
AddCommand = Callable[[str, Command], ArgumentParser]

_LIVE_JOBS = {
    "closed_minutes": closed_minutes.start_closed_minutes,
    "sliding_vwap": live_market.start_sliding_vwap,
    "bursts": live_market.start_bursts,
    "ticker": live_market.start_ticker,
}
_INPUTS = {
    "frames": "Parquet file or folder of feed frames",
    "subscriptions": "Parquet table of subscribed symbols",
}


def register_commands(add_command: AddCommand) -> None:
    """Register this module's commands and their options."""

    def add_job(
        name: str, handler: Command, *inputs: str, interval: str | None = None
    ) -> ArgumentParser:
        command = add_command(name, handler)
        for source in inputs:
            command.add_argument(
                f"--{source}", required=True, metavar="PATH", help=_INPUTS[source]
            )
        if interval:
            command.add_argument(
                "--interval",
                default=interval,
                help="trigger interval (default: %(default)s)",
            )
            command.add_argument(
                "--once",
                dest="interval",
                action="store_const",
                const=ONCE,
                help="work off what is there, then end",
            )
        return command

    add_job("publish", publish, "frames", interval=NO_PAUSE)

    command = add_job("bronze", run_bronze, interval=INGEST_INTERVAL)
    command.add_argument(
        "--batch-limit",
        type=int,
        metavar="N",
        help="most files, or Kafka records, per micro-batch",
    )
    command.add_argument(
        "--extra-fields",
        metavar="DDL",
        help="further message fields to keep, such as 'seq_no long'",
    )

    command = add_job("silver", run_silver, interval=MERGE_INTERVAL)
    command.add_argument(
        "--batch-limit", type=int, metavar="N", help="most Bronze files per micro-batch"
    )
    command.add_argument(
        "--subscriptions",
        metavar="PATH",
        help="keep only the symbols in this Parquet table",
    )
    command.add_argument(
        "--with-gold", action="store_true", help="update Gold after every micro-batch"
    )
    command.add_argument(
        "--with-tape",
        action="store_true",
        help="append new trades to the tape, for the live jobs",
    )
    command.add_argument(
        "--drop-late",
        type=float,
        metavar="SECONDS",
        help="drop trades behind a watermark",
    )

    add_job("backfill", backfill)
    add_job("repair", repair_silver)
    add_job("gold", refresh_gold).add_argument(
        "--incremental", action="store_true", help="redo only what Silver changed"
    )
    add_job("marts", refresh_marts, "subscriptions")
    add_job("run", run_everything, "frames", "subscriptions")

    alone_kwargs = {
        "action": "store_true",
        "help": "promise that no other job is writing the tables that this compacts",
    }
    command = add_job("catalog", publish_models)
    command.add_argument("--alone", **alone_kwargs)
    for field in fields(CatalogPublisher):
        command.add_argument(
            f"--{field.name}",
            default=field.default,
            metavar="NAME",
            help="default: %(default)s",
        )

    command = add_job("compact", compact)
    command.add_argument("--alone", **alone_kwargs)
    command.add_argument(
        "tables",
        nargs="*",
        default=["silver", REVENUE, METRICS],
        help="default: %(default)s",
    )
    command.add_argument(
        "--file-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="default: %(default)s",
    )

    command = add_job("expire", expire)
    command.add_argument("table")
    command.add_argument(
        "--keep",
        type=int,
        required=True,
        metavar="N",
        help="versions that must stay readable",
    )

    add_job("quarantine", quarantine, "frames")
    live_command = add_job("live", run_live, interval=MERGE_INTERVAL)
    live_command.add_argument("job", choices=_LIVE_JOBS)
    for command in (
        live_command,
        add_job(
            "monitor-quality", monitor_quality, "subscriptions", interval=MERGE_INTERVAL
        ),
    ):
        help_text = "partitions of the streaming state, if any; fixed at the first start (default: %(default)s)"
        command.add_argument(
            "--state-partitions",
            type=int,
            default=STATE_PARTITIONS,
            metavar="N",
            help=help_text,
        )
    add_job("monitor-delivery", monitor_delivery, "frames", interval=MERGE_INTERVAL)


def publish(lake: Lakehouse, options: Namespace) -> None:
    """Publish the feed's trade events to the topic."""
    lake.start_publisher(
        _read_frame_stream(lake, options), options.interval
    ).awaitTermination()


def run_bronze(lake: Lakehouse, options: Namespace) -> None:
    """Append topic records to Bronze."""
    extra_fields = (
        StructType.fromDDL(options.extra_fields) if options.extra_fields else None
    )
    lake.start_bronze(
        options.interval, options.batch_limit, extra_fields
    ).awaitTermination()


def run_silver(lake: Lakehouse, options: Namespace) -> None:
    """Upsert Bronze's trades into Silver."""
    trades_df = lake.bronze_trades(
        options.batch_limit,
        _read_subscriptions(lake, options) if options.subscriptions else None,
    )
    if options.drop_late is None:
        query = lake.start_silver(
            options.interval,
            trades_df,
            GOLD_TABLES if options.with_gold else (),
            options.with_tape,
        )
    elif options.with_gold or options.with_tape:
        raise SystemExit(
            "--drop-late cannot be combined with --with-gold or --with-tape"
        )
    else:
        query = lake.start_silver_dropping_late(
            trades_df, options.drop_late * SECOND, options.interval
        )
    query.awaitTermination()


def backfill(lake: Lakehouse, options: Namespace) -> None:
    """Merge all of Bronze into Silver in one commit, keeping existing trades that are newer."""
    silver.backfill(lake.silver, lake.bronze.read()).groupBy("action").count().show()


def repair_silver(lake: Lakehouse, options: Namespace) -> None:
    """Reparse Bronze's raw messages, accepting quoted numbers, and correct Silver in one commit."""
    repair.repair(lake.silver, lake.bronze.read(), lake.precedence).groupBy(
        "action"
    ).count().show()


def refresh_gold(lake: Lakehouse, options: Namespace) -> None:
    """Refresh the three Gold tables from Silver."""
    if options.incremental:
        gold_updates.update(lake.silver, lake.gold)
    elif not lake.gold.refresh(lake.trades()):
        log.info("Silver is empty, so nothing was written")


def refresh_marts(lake: Lakehouse, options: Namespace) -> int:
    """Build and validate the marts. Exits with 1 if a quality check fails."""
    return _exit_status(lake.refresh_marts(_read_subscriptions(lake, options)))


def publish_models(lake: Lakehouse, options: Namespace) -> None:
    """Register the staging views and materialized marts in the catalog so any session can query them by name."""
    _check_concurrent_write_safety([lake.silver, *lake.gold.tables.values()], options)
    lake.publish(
        CatalogPublisher(
            *(getattr(options, field.name) for field in fields(CatalogPublisher))
        )
    )


def run_everything(lake: Lakehouse, options: Namespace) -> int:
    """Run the full pipeline once on new feed frames. Exits with 1 if a mart quality check fails."""
    return _exit_status(
        lake.run_once(
            _read_frame_stream(lake, options), _read_subscriptions(lake, options)
        )
    )


def compact(lake: Lakehouse, options: Namespace) -> None:
    """Rewrite tables into fewer, larger files."""
    tables = {name: lake.table(name) for name in options.tables}
    _check_concurrent_write_safety(tables.values(), options)
    maintenance.compact_tables(lake.spark, tables, options.file_mb << 20).show(
        len(tables), truncate=False
    )


def expire(lake: Lakehouse, options: Namespace) -> None:
    """Expire a table's old versions and list the folders that can then be deleted."""
    _, unused_folders = lake.table(options.table).expire(options.keep)
    for folder in unused_folders:
        print(folder)
    log.info(
        "removing them frees %d bytes",
        sum(Folder(lake.spark, folder).size() for folder in unused_folders),
    )


def quarantine(lake: Lakehouse, options: Namespace) -> None:
    """Write records rejected by the publisher and Silver to quarantine/feed and quarantine/silver."""
    lake.quarantine(
        "feed",
        feed.get_rejected_frames(
            lake.spark.read.schema(FEED_FRAME).parquet(options.frames)
        ),
    )
    lake.quarantine("silver", silver.get_rejected_entries(lake.bronze.read()))


def run_live(lake: Lakehouse, options: Namespace) -> None:
    """Compute a streaming market metric from the trade tape and write it to live/JOB."""
    if options.job == "closed_minutes":
        lake = _with_state_store(lake, options)
    _LIVE_JOBS[options.job](
        lake.tape.read_stream(), *_live_target(lake, options.job, options)
    ).awaitTermination()


def monitor_quality(lake: Lakehouse, options: Namespace) -> None:
    """Count Bronze's faulty messages and entries per minute, as live/quality."""
    lake = _with_state_store(lake, options)
    sources = lake.bronze.read_stream(), _read_subscriptions(lake, options)
    monitors.start_quality_monitor(
        *sources, *_live_target(lake, "quality", options)
    ).awaitTermination()


def monitor_delivery(lake: Lakehouse, options: Namespace) -> None:
    """Check that the feed's trades reach the topic in time, as live/delivery."""
    sources = _read_frame_stream(lake, options), lake.topic.read_stream(lake.spark)
    monitors.start_delivery_audit(
        *sources, *_live_target(lake, "delivery", options)
    ).awaitTermination()


def _check_concurrent_write_safety(tables: Iterable[Table], options: Namespace) -> None:
    """Require --alone if the storage could let compaction and a stream both commit the same version."""
    for table in tables:
        if table.exists() and not (
            options.alone or Folder(table.spark, table.path).publishes_exclusively
        ):
            raise SystemExit(
                f"{table.path} cannot take two writers safely; stop its stream and pass --alone"
            )


def _with_state_store(lake: Lakehouse, options: Namespace) -> Lakehouse:
    session = runner.create_stateful_session(lake.spark, options.state_partitions)
    return Lakehouse(session, options.root, lake.paths, lake.topic)


def _read_frame_stream(lake: Lakehouse, options: Namespace) -> DataFrame:
    return stream_parquet(lake.spark, options.frames, FEED_FRAME)


def _read_subscriptions(lake: Lakehouse, options: Namespace) -> DataFrame:
    return lake.spark.read.schema(SUBSCRIPTION).parquet(options.subscriptions)


def _live_target(
    lake: Lakehouse, job: str, options: Namespace
) -> tuple[str, str, str | None]:
    """Return the output path, checkpoint location and trigger interval of a live job."""
    return f"{lake.paths['live']}/{job}", lake.checkpoint(job), options.interval


def _exit_status(report: GateReport) -> int:
    report.log()
    return 0 if report.passed else 1
