"""Incremental staging of the order system's collections from JSON export files."""

from pyspark.sql import DataFrame

from larder.operators.batching import filter_after_cursor
from larder.sources.exports import REJECT_ID_EXPR, read_export
from larder.staging.envelopes import merge_documents
from larder.staging.tables import COLLECTIONS, DOCUMENT_ENVELOPES
from larder.storage.cursors import START_TIME
from larder.storage.files import Folder
from larder.storage.scratch import materialize, scratch_scope
from larder.storage.warehouse import Warehouse


def stage_exports(warehouse: Warehouse, export_dir: str, collection: str) -> None:
    """Stage the unprocessed files in ``<export_dir>/<collection>``.

    A file stream tracks processed files and checkpoints after the merge. A late-arriving version
    is applied unless a newer one is already staged. Invalid lines are stored as rejects.
    """
    if not Folder(warehouse.spark, export_dir).has(collection):
        return

    @scratch_scope()
    def process_batch(batch_df: DataFrame, _: int) -> None:
        documents = materialize(batch_df, warehouse.spark)
        warehouse.reject(DOCUMENT_ENVELOPES[collection].name, documents, REJECT_ID_EXPR)
        valid_documents = documents.where("problem IS NULL")
        merge_documents(
            warehouse,
            collection,
            filter_after_cursor(valid_documents, "update_ts", START_TIME),
        )

    collection_dir = f"{export_dir}/{collection}"
    (
        read_export(warehouse.spark.readStream, collection_dir, COLLECTIONS[collection])
        .writeStream.option(
            "checkpointLocation", f"{warehouse.root}/streams/{collection}_exports"
        )
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
