"""Publish the staging views and marts to a catalog, so sessions can query them without this library or any paths.

No data is copied. Each catalog table points at the immutable Parquet directories of one table version.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickstrata.functions.naming import alias_columns
from tickstrata.layers.gold import METRICS, REVENUE, Gold
from tickstrata.layers.marts import HOURLY, SUMMARY, Marts
from tickstrata.layers.staging import (
    METRICS_VIEW,
    REVENUE_VIEW,
    TRADES_VIEW,
    VIEW_QUERIES,
)
from tickstrata.session import run_concurrently
from tickstrata.tables.snapshot import Snapshot
from tickstrata.tables.table import Table

# SQL expression for the number of trades represented by one row of each model.
_TRADES_PER_ROW = {
    TRADES_VIEW: "1",
    REVENUE_VIEW: "trade_count",
    METRICS_VIEW: "trade_count",
    SUMMARY: "trade_count",
    HOURLY: "hourly_trade_count",
}


@dataclass(frozen=True)
class CatalogPublisher:
    """Publishes models to the given catalog and schemas. The ``sources`` schema holds the views' source tables."""

    catalog: str = "spark_catalog"
    staging: str = "staging"
    marts: str = "marts"
    sources: str = "staging_sources"

    def name_of(self, model: str) -> str:
        return _quote_identifier(
            self.catalog, self.staging if model in VIEW_QUERIES else self.marts, model
        )

    def publish(
        self, silver: Table, gold: Gold, marts: Marts, schema_root: str
    ) -> None:
        """Create the five models, or atomically repoint each one to its current table version.

        Pending upserts are compacted first, since plain SQL would otherwise also read superseded rows. As with any
        Spark table, a session that has already read a mart keeps seeing that version until ``REFRESH TABLE``.
        """
        spark = silver.spark
        for schema in (self.sources, self.staging, self.marts):
            location = _sql_literal(f"{schema_root}/{schema}")
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.catalog, schema)} LOCATION {location}"
            )
        sources = {
            TRADES_VIEW: silver,
            REVENUE_VIEW: gold.tables[REVENUE],
            METRICS_VIEW: gold.tables[METRICS],
        }
        commits = run_concurrently(
            spark, *(table.compact for table in sources.values())
        )
        for (view, table), commit in zip(sources.items(), commits, strict=True):
            self._publish_view(spark, view, table.snapshot(commit.version))
        for mart, table in marts.tables.items():
            snapshot = table.snapshot()
            _create_table(spark, self.name_of(mart), snapshot)
            spark.sql(
                f"ALTER TABLE {self.name_of(mart)} SET LOCATION {_sql_literal(snapshot.location)}"
            )

    def contents(self, spark: SparkSession) -> DataFrame:
        """Return row and trade counts per model and symbol, reading only through the catalog."""

        def summarize_model(model: str) -> DataFrame:
            aggregations = alias_columns(
                layer=lit("staging" if model in VIEW_QUERIES else "marts"),
                kind=lit(
                    "view"
                    if spark.catalog.getTable(self.name_of(model)).tableType == "VIEW"
                    else "table"
                ),
                row_count="count(*)",
                trade_count=f"sum({_TRADES_PER_ROW[model]})",
            )
            return (
                spark.table(self.name_of(model))
                .groupBy(lit(model).alias("model"), "symbol")
                .agg(*aggregations)
            )

        return reduce(DataFrame.union, map(summarize_model, _TRADES_PER_ROW))

    def _publish_view(self, spark: SparkSession, view: str, snapshot: Snapshot) -> None:
        """Publish a view over a version-specific source table, so no session uses a stale cached file listing."""
        qualify = partial(_quote_identifier, self.catalog, self.sources)
        source = f"{view}_{snapshot.commit.committed_at:%Y%m%d_%H%M%S_%f}"
        old_source = spark.catalog.tableExists(
            self.name_of(view)
        ) and _get_table_properties(spark, self.name_of(view)).get("source")
        _create_table(spark, qualify(source), snapshot)
        query = VIEW_QUERIES[view].format(source=qualify(source))
        spark.sql(
            f"CREATE OR REPLACE VIEW {self.name_of(view)} TBLPROPERTIES (source = '{source}') AS {query}"
        )
        if old_source and old_source != source:
            # The table is external, so dropping it doesn't delete its files.
            spark.sql(f"DROP TABLE IF EXISTS {qualify(old_source)}")


def _create_table(spark: SparkSession, name: str, snapshot: Snapshot) -> None:
    """Create an external table over a snapshot's base files and register any date partitions."""
    commit = snapshot.commit
    date_column = snapshot.commit.layout.date_column
    options = f"{f'PARTITIONED BY ({date_column})' if date_column else ''} LOCATION {_sql_literal(snapshot.location)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({commit.schema.toDDL()}) USING parquet {options}"
    )
    if date_column and commit.base:
        date_paths = snapshot.folders_by_date().items()
        partitions = (
            f"PARTITION ({date_column} = {_sql_literal(day)}) LOCATION {_sql_literal(path)}"
            for day, path in date_paths
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}")


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _sql_literal(value: object) -> str:
    return (
        "NULL"
        if value is None
        else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
