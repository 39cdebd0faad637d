"""Streaming queries that merge each micro-batch of files arriving in an inbox folder."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from larder.operators.joins import union_all
from larder.session import run_in_parallel
from larder.sources.catalog import SCHEMAS, Sources, get_sequence_column
from larder.storage.files import Folder
from larder.storage.scratch import COMPACT_FILES, materialize, scratch_scope
from larder.storage.table import to_ddl
from larder.storage.warehouse import Warehouse


def read_inbox_stream(
    spark: SparkSession, inbox: str, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``<inbox>/<source>`` as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    folder = Folder(spark, f"{inbox}/{source}")
    folder.create()
    return (
        spark.readStream.schema(to_ddl(SCHEMAS[source]))
        .options(**options)
        .parquet(folder.path)
    )


def deliver(rows: DataFrame, inbox: str, source: str) -> None:
    """Append ``rows`` to ``<inbox>/<source>`` as Parquet files."""
    rows.write.options(**COMPACT_FILES).mode("append").parquet(f"{inbox}/{source}")


@dataclass(frozen=True)
class Flow:
    """A streaming query that loads one or more sources into a warehouse.

    All sources are read by the same query, so that each table has a single writer.

    Attributes:
        name: Identifies the query's checkpoint location.
        merge: Called with the warehouse and each source's micro-batch, in source order.
        prepare: A streaming transformation applied to each source first, such as an aggregation.
    """

    name: str
    sources: tuple[str, ...]
    merge: Callable[..., object]
    prepare: Callable[[DataFrame], DataFrame] = lambda stream: stream

    def start(
        self,
        warehouse: Warehouse,
        inbox: str,
        *,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or ``availableNow`` if unset."""
        combined_stream = union_all(
            self.prepare(
                read_inbox_stream(warehouse.spark, inbox, source, files_per_batch)
            ).selectExpr(f"struct(*) AS {source}")
            for source in self.sources
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            combined_stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse.root}/streams/{self.name}")
            .foreachBatch(lambda batch_df, _: self._apply(warehouse, batch_df))
            .trigger(**trigger)
            .start()
        )

    def drain(
        self, warehouse: Warehouse, inbox: str, files_per_batch: int | None = None
    ) -> None:
        """Process all files that have arrived since the last checkpoint, then stop."""
        self.start(warehouse, inbox, files_per_batch=files_per_batch).awaitTermination()

    def replay(self, warehouse: Warehouse, sources: Sources, num_batches: int) -> None:
        """Replay source tables in arrival order, restarting from the checkpoint between batches.

        Subsequent replays into the same warehouse deliver only new rows.
        """
        inbox = f"{warehouse.root}/inbox/{self.name}"
        increments, writes_by_source = [], []
        for source in self.sources:
            sequence_column = get_sequence_column(source)
            workflow = f"inbox/{self.name}/{source}"
            increments.append(
                warehouse.cursors.increment(
                    workflow, sources.read(source), sequence_column
                )
            )
            batches = increments[-1].parts(num_batches)
            writes_by_source.append(
                [partial(deliver, batch_df, inbox, source) for batch_df in batches]
            )
        for batch_writes in zip_longest(*writes_by_source):
            run_in_parallel(warehouse.spark, *filter(None, batch_writes))
            self.drain(warehouse, inbox)
        for increment in increments:
            increment.commit()

    @scratch_scope()
    def _apply(self, warehouse: Warehouse, batch_df: DataFrame) -> None:
        # Merges scan a batch repeatedly, and micro-batches lack column pruning and filter pushdown.
        materialized_df = materialize(batch_df, warehouse.spark)
        source_dfs = (
            materialized_df.where(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in self.sources
        )
        self.merge(warehouse, *source_dfs)
