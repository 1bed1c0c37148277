"""Replay recorded rows as a stream, one batch at a time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when
from pyspark.sql.streaming import StreamingQuery

from tickstrata.functions.time import get_ordinal_range, to_ordinal
from tickstrata.sources.files import Folder
from tickstrata.sources.scratch import scratch_folder


class Replay:
    """Stages rows in scratch storage, split into batches by an integer expression, and exposes them as ``stream``.

    A batch can span any number of files, which all become visible at once. A job therefore reads each batch
    as one micro-batch, which ``maxFilesPerTrigger`` cannot guarantee.
    """

    def __init__(self, rows: DataFrame, batch_expr: Column):
        spark = rows.sparkSession
        self._folder = Folder(spark, scratch_folder(spark))
        rows.withColumn("delivery", batch_expr).write.parquet(
            self._folder / "waiting", partitionBy="delivery"
        )
        self._waiting = {
            int(name.partition("=")[2])
            for name in self._folder.names("waiting/delivery=*")
        }
        self._folder.make("inbox")
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", "true"
        )
        self.stream = reader.parquet(self._folder / "inbox")

    @classmethod
    def in_halves(cls, rows: DataFrame, column: str) -> "Replay":
        """Put rows up to the midpoint of an integer or timestamp column in batch 1, and the rest in batch 2."""
        midpoint = sum(get_ordinal_range(rows, column) or ()) // 2
        return cls(rows, when(to_ordinal(rows, column) <= midpoint, 1).otherwise(2))

    def release(self, batch_number: int) -> None:
        """Make a pending batch visible to the stream. Does nothing if the batch has no rows."""
        if batch_number in self._waiting:
            self._folder.move(
                f"waiting/delivery={batch_number}", f"inbox/{batch_number}"
            )
            self._waiting.remove(batch_number)

    def play(self, query: StreamingQuery) -> None:
        """Feed the remaining batches to a running query in ascending order, then stop the query."""
        try:
            for batch_number in sorted(self._waiting):
                self.release(batch_number)
                query.processAllAvailable()
        finally:
            query.stop()
