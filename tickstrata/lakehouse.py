"""Storage paths, tables and jobs for a single lakehouse deployment."""

from collections.abc import Collection, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickstrata.errors import MissingTableError
from tickstrata.layers import silver, staging
from tickstrata.layers.bronze import Bronze
from tickstrata.layers.gold import Gold
from tickstrata.layers.marts import Marts
from tickstrata.layers.publishing import CatalogPublisher
from tickstrata.layers.tape import Tape
from tickstrata.quality import gate
from tickstrata.quality.data_tests import TEST_RESULTS_SCHEMA
from tickstrata.schemas import SILVER
from tickstrata.session import create_small_dataframe
from tickstrata.sources.scratch import scratch_folder
from tickstrata.sources.topic import FolderTopic, Topic
from tickstrata.streaming import ingest
from tickstrata.streaming.runner import INGEST_INTERVAL, MERGE_INTERVAL, NO_PAUSE, ONCE
from tickstrata.tables.table import Table

STORAGE_AREAS = (
    "topic",
    "bronze",
    "silver",
    "tape",
    "gold",
    "marts",
    "quarantine",
    "live",
    "checkpoints",
)


class Lakehouse:
    """A deployment's tables and jobs. Each storage area defaults to ``root/<area>`` unless overridden in ``paths``.

    By default, deduplication keeps the record with the latest log time for each trade, so rebuilding Bronze from
    the topic produces the same Silver.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        paths: Mapping[str, str] | None = None,
        topic: Topic | None = None,
        keys: Sequence[str] = silver.TRADE_KEY,
        precedence: Sequence[str] = silver.BY_LOG_TIME,
    ):
        self.spark = spark
        self.paths = {area: f"{root}/{area}" for area in STORAGE_AREAS} | dict(
            paths or {}
        )
        self.precedence = precedence
        self.topic = topic or FolderTopic(self.paths["topic"])
        self.bronze = Bronze(spark, self.paths["bronze"])
        self.silver = silver.silver_table(spark, self.paths["silver"], keys, precedence)
        self.tape = Tape(spark, self.paths["tape"])
        self.gold = Gold(spark, self.paths["gold"])
        self.marts = Marts(spark, self.paths["marts"])

    @classmethod
    def in_scratch(cls, spark: SparkSession, **options) -> "Lakehouse":
        """Create an empty lakehouse in a scratch directory."""
        return cls(spark, scratch_folder(spark), **options)

    @property
    def tables(self) -> dict[str, Table]:
        """The versioned Silver, Gold and mart tables, keyed by name."""
        return {"silver": self.silver} | self.gold.tables | self.marts.tables

    def table(self, name: str) -> Table:
        """Look up a table by its name in ``tables``, or by storage area and folder, such as ``live/ticker``."""
        area, _, folder = name.partition("/")
        if folder and area in self.paths:
            return Table(self.spark, f"{self.paths[area]}/{folder}")
        if name not in self.tables:
            raise MissingTableError(
                f"there is no table {name}; choose from {', '.join(self.tables)}"
            )
        return self.tables[name]

    def checkpoint(self, job_name: str) -> str:
        return f"{self.paths['checkpoints']}/{job_name}"

    def trades(self) -> DataFrame:
        """Return the current Silver rows, or an empty DataFrame before the first write."""
        return self.silver.read_or_empty(SILVER)

    def quarantine(self, name: str, rejected_df: DataFrame) -> DataFrame:
        """Overwrite a quarantine table and return its contents."""
        table = self.table(f"quarantine/{name}")
        table.replace(rejected_df)
        return table.read()

    def register_views(self) -> None:
        """Register the current table snapshots and the staging views as temp views for ``spark.sql``."""
        staging.register_views(self.trades(), self.gold)
        for name, table in self.tables.items():
            if table.exists():
                table.read().createOrReplaceTempView(name)

    def publish(self, publisher: CatalogPublisher) -> None:
        """Publish the current snapshot of the staging views and stored marts to the catalog for all sessions."""
        publisher.publish(
            self.silver, self.gold, self.marts, f"{self.paths['marts']}/_schemas"
        )

    def start_publisher(
        self, frames: DataFrame, interval: str | None = NO_PAUSE
    ) -> StreamingQuery:
        """Publish trade events from a stream of feed frames to the topic."""
        return ingest.start_publisher(
            frames, self.topic, self.checkpoint("publisher"), interval
        )

    def start_bronze(
        self,
        interval: str | None = INGEST_INTERVAL,
        batch_limit: int | None = None,
        extra_fields: StructType | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that appends topic records to Bronze."""
        records = self.topic.read_stream(self.spark, batch_limit)
        return ingest.start_bronze(
            records, self.bronze, self.checkpoint("bronze"), interval, extra_fields
        )

    def bronze_trades(
        self, batch_limit: int | None = None, subscriptions: DataFrame | None = None
    ) -> DataFrame:
        """Stream trades from Bronze as input to Silver, optionally filtered to the subscribed symbols."""
        trades = silver.flatten(self.bronze.read_stream(batch_limit))
        return (
            trades
            if subscriptions is None
            else silver.join_subscriptions(trades, subscriptions).select(
                *trades.columns
            )
        )

    def start_silver(
        self,
        interval: str | None = MERGE_INTERVAL,
        trades: DataFrame | None = None,
        gold_tables: Collection[str] = (),
        with_tape: bool = False,
    ) -> StreamingQuery:
        """Upsert ``trades`` (default: ``bronze_trades``) into Silver.

        The requested Gold tables and, optionally, the tape are updated after each micro-batch.
        """
        return ingest.start_silver(
            self.bronze_trades() if trades is None else trades,
            self.silver,
            self.checkpoint("silver"),
            interval,
            self.precedence,
            gold=self.gold if gold_tables else None,
            gold_tables=gold_tables,
            tape=self.tape if with_tape else None,
        )

    def start_silver_dropping_late(
        self, trades: DataFrame, delay: timedelta, interval: str | None = MERGE_INTERVAL
    ) -> StreamingQuery:
        """Upsert a stream of trades with a watermark that drops late data. Use instead of ``start_silver``."""
        return ingest.start_silver_dropping_late(
            trades, self.silver, self.checkpoint("silver"), interval, delay
        )

    def refresh_marts(
        self, subscriptions: DataFrame, alert: gate.AlertCallback = gate.log_alert
    ) -> gate.GateReport:
        """Build the marts from stored Gold and test them. The outcome is stored as ``marts/test_results``."""
        report = gate.refresh_marts(
            self.trades(), subscriptions, self.gold, self.marts, alert
        )
        self.table("marts/test_results").replace(
            create_small_dataframe(
                self.spark, report.tests, TEST_RESULTS_SCHEMA
            ).coalesce(1)
        )
        return report

    def run_once(self, frames: DataFrame, subscriptions: DataFrame) -> gate.GateReport:
        """Process a stream's new feed frames through every layer, then build and test the marts."""
        self.start_publisher(frames, ONCE).awaitTermination()
        self.start_bronze(ONCE).awaitTermination()
        self.start_silver(ONCE).awaitTermination()
        self.gold.refresh(self.trades())
        return self.refresh_marts(subscriptions)
