"""Bronze layer: the raw payload and parsed envelope of every topic record, including malformed ones.

The table is partitioned by ingestion date and written by Spark's streaming file sink, whose metadata log makes
appends atomic and exactly-once. Each writer's schema is stored alongside the data, so readers can resolve the
merged schema without opening every file.
"""

import hashlib
import json
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit
from pyspark.sql.types import StructType

from tickstrata.errors import MissingTableError
from tickstrata.functions.naming import alias_columns
from tickstrata.functions.time import utc_date
from tickstrata.functions.wire import with_parsed_message
from tickstrata.operators.keyed import top_n_with_position
from tickstrata.schemas import merge_schemas
from tickstrata.sources.files import Folder
from tickstrata.sources.parquet import stream_parquet


def build_bronze_rows(
    records: DataFrame, extra_fields: StructType | None = None
) -> DataFrame:
    """Build one Bronze row per topic record. ``extra_fields`` are top-level message fields to keep as columns."""
    return (
        with_parsed_message(records, "payload", extra_fields=extra_fields)
        .selectExpr(
            "make_valid_utf8(string(payload)) AS json_str",
            "kafka_ts",
            "current_timestamp() AS ingested_at",
            "message.*",
            "log_partition",
            "log_offset",
        )
        .withColumn("ingest_date", utc_date("ingested_at"))
    )


class Bronze:
    """The stored Bronze table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def admit(self, schema: StructType) -> None:
        """Evolve the table schema to include a writer's schema. Raises TypeError if a column's type would change."""
        schema_json = merge_schemas(*self._schemas(), schema).json()
        with suppress(FileExistsError):
            self._folder.publish_text(
                f"_schemas/{hashlib.sha256(schema_json.encode()).hexdigest()}.json",
                schema_json,
            )

    def schema(self) -> StructType:
        """Return the merged schema of all writers, with the partition column last to match Spark's read order."""
        schemas = self._schemas()
        if not schemas:
            raise MissingTableError(f"there is no Bronze table at {self.path}")
        return StructType(
            sorted(
                merge_schemas(*schemas), key=lambda field: field.name == "ingest_date"
            )
        )

    def read(self) -> DataFrame:
        """Read all rows with the merged schema. A column is null in rows written before it was added."""
        return self.spark.read.schema(self.schema()).parquet(self.path)

    def read_stream(self, max_files: int | None = None) -> DataFrame:
        return stream_parquet(self.spark, self.path, self.schema(), max_files)

    def _schemas(self) -> list[StructType]:
        schema_jsons = [
            self._folder.read_text(f"_schemas/{name}")
            for name in self._folder.names("_schemas/*.json")
        ]
        return sorted(
            (
                StructType.fromJson(json.loads(schema_json))
                for schema_json in schema_jsons
            ),
            key=len,
        )


def sample_report(bronze_df: DataFrame, limit: int = 3) -> DataFrame:
    """Return sample Bronze rows along with the table's row count and column names."""
    summary_cols = alias_columns(
        total_rows=bronze_df.select(count("*")).scalar(),
        column_names=lit(",".join(bronze_df.columns)),
    )
    return bronze_df.limit(limit).select(
        *summary_cols, "kafka_ts", "ingested_at", "channel", "type"
    )


def get_append_history(bronze_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest Bronze versions. Each version is one append, identified by its ``ingested_at`` value.

    Version numbers and row counts are derived backwards from the table totals, so only the returned versions are
    sorted.
    """
    appends = (
        bronze_df.groupBy("ingested_at").count().toDF("committed_at", "rows_added")
    )
    totals = appends.selectExpr(
        "struct(count(*) AS versions, sum(rows_added) AS size)"
    ).scalar()
    return (
        top_n_with_position(appends, [desc("committed_at")], limit)
        .withColumn("whole", totals)
        .selectExpr(
            "whole.versions - position AS version",
            "committed_at",
            "'append' AS operation",
            "rows_added",
            "whole.size + rows_added - sum(rows_added) OVER (ORDER BY committed_at DESC) AS total_rows",
        )
    )
