"""Readers for plan input tables, resolved by name in a data directory.

A recorded table is the Parquet file or directory ``<name>.parquet``. The data directory may also be a lakehouse root,
whose topic, Bronze and Silver are the fallbacks for ``topic_records``, ``bronze_events`` and ``silver_trades``.
"""

from pyspark.sql import DataFrame, SparkSession

from tickstrata import schemas
from tickstrata.lakehouse import Lakehouse
from tickstrata.sources.files import Folder
from tickstrata.sources.parquet import stream_parquet
from tickstrata.sources.topic import FolderTopic, Topic

SCHEMAS = {
    "feed_frames": schemas.FEED_FRAME,
    "topic_records": schemas.TOPIC_RECORD,
    "bronze_events": schemas.BRONZE,
    "silver_trades": schemas.SILVER,
    "trade_batches": schemas.BATCHED_TRADE,
    "subscriptions": schemas.SUBSCRIPTION,
}
_LAYER_READERS = {
    "topic_records": lambda lake: lake.topic.read(lake.spark),
    "bronze_events": lambda lake: lake.bronze.read(),
    "silver_trades": lambda lake: lake.silver.read(),
}
_LAYER_STREAM_READERS = {
    "topic_records": lambda lake: lake.topic.read_stream(lake.spark),
    "bronze_events": lambda lake: lake.bronze.read_stream(),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    if lake := _get_fallback_lakehouse(spark, data_dir, name):
        return _LAYER_READERS[name](lake).select(*SCHEMAS[name].names)
    return spark.read.schema(SCHEMAS[name]).parquet(_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files."""
    lake = _get_fallback_lakehouse(spark, data_dir, name)
    return (
        _LAYER_READERS[name](lake)
        if lake
        else spark.read.parquet(_path(data_dir, name))
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table with its declared schema. Silver overwrites rows, so it requires a recorded Parquet snapshot."""
    if name in _LAYER_STREAM_READERS and (
        lake := _get_fallback_lakehouse(spark, data_dir, name)
    ):
        return _LAYER_STREAM_READERS[name](lake)
    return stream_parquet(spark, _path(data_dir, name), SCHEMAS[name])


def open_topic(spark: SparkSession, data_dir: str) -> Topic:
    """Open ``topic_records`` as a topic that a lakehouse can ingest."""
    lake = _get_fallback_lakehouse(spark, data_dir, "topic_records")
    return lake.topic if lake else FolderTopic(_path(data_dir, "topic_records"))


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, _path(data_dir, name)).exists()


def _path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _get_fallback_lakehouse(
    spark: SparkSession, data_dir: str, name: str
) -> Lakehouse | None:
    """Return the lakehouse at ``data_dir`` if the table maps to a layer and has no Parquet recording, else None."""
    return (
        Lakehouse(spark, data_dir)
        if name in _LAYER_READERS and not table_exists(spark, data_dir, name)
        else None
    )
