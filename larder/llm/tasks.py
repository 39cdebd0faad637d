"""Running array code in Spark tasks, on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import Any
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.arrays import lengths_to_offsets, run_starts
from larder.storage.scratch import create_session_folder

Batches = Iterable[pa.RecordBatch]
Columns = Iterator[Mapping[str, Any]]

_ARCHIVE_NAME = "larder-library.zip"
_distribution_lock = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Hand this package to the executors, once per application."""
    with _distribution_lock:
        if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
            return
        package = Path(__file__).parents[1]
        content = BytesIO()
        with ZipFile(content, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        folder = create_session_folder(spark, "library")
        path = folder.file_system.makeQualified(folder.handle(_ARCHIVE_NAME))
        stream = folder.file_system.create(path, False)
        try:
            stream.write(content.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(path.toString())


def map_batches(
    rows: DataFrame, step: Callable[..., Columns], schema: str, *given
) -> DataFrame:
    """Apply ``step(batches, *given)`` to each partition. It yields columns by name."""
    distribute_package(rows.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        for columns in step((batch for batch in batches if len(batch)), *given):
            yield pa.RecordBatch.from_pydict(columns, fields)

    run.__name__ = step.__name__.lstrip("_")
    return rows.mapInArrow(run, schema)


def split_batches_by_size(
    batches: Batches, column: str = "text", max_bytes: int = 1 << 19
) -> Batches:
    """Cut batches so that each holds at most ``max_bytes`` of a column, plus one more value."""
    for batch in batches:
        before = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for start, end in pairwise([*run_starts(before // max_bytes), len(batch)]):
            yield batch[start:end]


def align_batches_to_groups(batches: Batches, *keys: str) -> Batches:
    """Recut batches sorted by numeric ``keys`` so that no group, of bounded size, spans two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*held, batch])
        last = run_starts(*(batch[key].to_numpy() for key in keys))[-1]
        if last:
            yield batch[:last]
        held = [batch[last:]]
    yield from held
