"""Shared setup for streaming jobs: sources, output tables and checkpoints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ratelane.session import task_count
from ratelane.sources.outputs import Outputs
from ratelane.sources.tables import stream_table
from ratelane.streaming.tables import Combine, StreamTable

FILES_PER_BATCH = 1000

# Rows may arrive arbitrarily late, so there is no watermark to evict state. RocksDB keeps it on disk, off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamRun:
    """A single run of a streaming job. Later runs with the same output directory resume from its checkpoint."""

    def __init__(
        self, job: str, spark: SparkSession, input_dir: str, output_dir: str | None
    ):
        self.job = job
        self.spark = spark
        self.input_dir = input_dir
        self.outputs = Outputs(spark, output_dir)

    def source(self, name: str) -> DataFrame:
        """Read an input table as a stream using its declared schema."""
        return stream_table(self.spark, self.input_dir, name, FILES_PER_BATCH)

    def table(
        self, name: str, combine: Combine | None = None, part: Column | None = None
    ) -> StreamTable:
        """Return the job's output table with the given name."""
        return StreamTable(self.spark, self.outputs.path(name), combine, part)

    def drain(self, writer: DataStreamWriter) -> None:
        """Run the streaming query until all available input has been processed."""
        checkpointed_writer = writer.option(
            "checkpointLocation", self.outputs.path(f"checkpoints/{self.job}")
        )
        # A query copies the session config at startup, so these defaults can be unset once it has started.
        stream_conf = {
            **STATE_SETTINGS,
            "spark.sql.shuffle.partitions": task_count(self.spark),
        }
        defaults = {
            key: value
            for key, value in stream_conf.items()
            if self.spark.conf.get(key, None) is None
        }
        try:
            for key, value in defaults.items():
                self.spark.conf.set(key, value)
            query = checkpointed_writer.trigger(availableNow=True).start()
        finally:
            for key in defaults:
                self.spark.conf.unset(key)
        try:
            query.awaitTermination()
        finally:
            query.stop()
