"""The message log between the publisher and Bronze: a Kafka topic, or a Parquet directory that emulates one.

Both read and write records of ``log_offset, log_partition, kafka_ts, payload``. Messages have no key.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickstrata.schemas import TOPIC_RECORD
from tickstrata.sources.parquet import stream_parquet


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files.

    Use either a single streaming writer or batch writes: the file sink's metadata log hides all other files.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TOPIC_RECORD).parquet(self.path)

    def read_stream(
        self, spark: SparkSession, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream all records from the beginning, at most ``batch_limit`` files per micro-batch."""
        return stream_parquet(spark, self.path, TOPIC_RECORD, batch_limit)

    def write(self, records: DataFrame) -> None:
        records.write.parquet(self.path, mode="append")

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        return records.writeStream.format("parquet").option("path", self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath. Writes are at-least-once."""

    bootstrap_servers: str
    name: str

    @property
    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }

    @property
    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            "kafka.enable.idempotence": "true",
            "kafka.acks": "all",
            "kafka.linger.ms": "20",
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(spark.read.load(format="kafka", **self.read_options))

    def read_stream(
        self, spark: SparkSession, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream from the earliest offset, at most ``batch_limit`` records per micro-batch."""
        limit = {} if batch_limit is None else {"maxOffsetsPerTrigger": batch_limit}
        # minPartitions splits Kafka partitions across tasks, so a topic with few partitions still uses every core.
        num_tasks = spark.sparkContext.defaultParallelism
        return from_kafka(
            spark.readStream.load(
                format="kafka", minPartitions=num_tasks, **self.read_options, **limit
            )
        )

    def write(self, records: DataFrame) -> None:
        to_kafka(records).write.save(format="kafka", **self.write_options)

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(records).writeStream.format("kafka").options(**self.write_options)
        )


Topic = FolderTopic | KafkaTopic


def from_kafka(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "offset AS log_offset",
        "bigint(partition) AS log_partition",
        "timestamp AS kafka_ts",
        "value AS payload",
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Select only the payload as the Kafka value. The broker assigns the partition, offset and timestamp."""
    return records.selectExpr("payload AS value")
