"""Base classes for streaming jobs, with checkpointing and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pinproof.session import SMALL_FILE_SETTINGS, session_defaults, session_settings
from pinproof.storage import files, scratch
from pinproof.storage.batches import BatchTables

_STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Without a watermark, state is never evicted, so keep it on disk instead of on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


class QueryGroup:
    """The streaming queries of one job, which are all stopped if any of them fails."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = queries

    def awaitTermination(self) -> None:
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and output ``tables`` in ``folder``.

    ``partitions`` is the number of state store partitions and defaults to one per core. It cannot
    be changed after the first start, so choose it for the eventual size of the state.
    """

    output_mode = "append"
    schemas: ClassVar[Mapping[str, str]]

    def __init__(self, spark: SparkSession, folder: str, partitions: int | None = None):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.partitions = partitions
        self.tables = BatchTables(spark, self.folder, **self.schemas)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform`` output. The batch is replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> StreamingQuery | QueryGroup:
        """Start the job with the trigger interval ``every``, such as '1 minute'.

        Without an interval, the job processes all available input and stops.
        """
        return self._run(
            self.transform(stream), self.write, "checkpoint", every, self.output_mode
        )

    def _run(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        checkpoint_name: str,
        every: str | None,
        output_mode: str = "append",
    ) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Materialize the batch so the stateful step runs once. This also moves downstream work
            # to the caller's session, which unlike the stream's can use adaptive query execution.
            with scratch.temp_folder(self.spark) as folder:
                batch.write.parquet(f"{folder}/batch")
                write_batch(
                    self.spark.read.schema(batch.schema).parquet(f"{folder}/batch"),
                    batch_id,
                )

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.folder}/{checkpoint_name}")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        partition_default = {
            _STATE_PARTITIONS_KEY: str(self.spark.sparkContext.defaultParallelism)
        }
        partition_override = (
            {_STATE_PARTITIONS_KEY: str(self.partitions)} if self.partitions else {}
        )
        with (
            session_defaults(
                self.spark, _STATE_DEFAULTS | SMALL_FILE_SETTINGS | partition_default
            ),
            session_settings(self.spark, partition_override),
        ):
            return writer.start()


class EnrichingJob(StreamJob):
    """A job in which a stateless enrichment query stages the input of a stateful query.

    The enrichment query joins each batch to large lookup tables, reading only the partitions it
    needs. It writes at least once, so ``transform`` must tolerate duplicates after a failure.
    """

    enriched_schema: ClassVar[str]

    @abstractmethod
    def enrich(self, batch: DataFrame) -> DataFrame:
        """Enrich one input micro-batch, returning the rows to pass to ``transform``."""

    def start(self, stream: DataFrame, every: str | None = None) -> QueryGroup:
        staging_folder = f"{self.folder}/enriched"
        files.make_folder(staging_folder)

        def write_enriched(batch: DataFrame, batch_id: int) -> None:
            self.enrich(batch).write.parquet(staging_folder, mode="append")

        enrichment_query = self._run(stream, write_enriched, "enriching", every)
        try:
            if every is None:
                enrichment_query.awaitTermination()
            enriched = self.spark.readStream.load(
                staging_folder, "parquet", self.enriched_schema
            )
            return QueryGroup(enrichment_query, super().start(enriched, every))
        except BaseException:
            enrichment_query.stop()
            raise
