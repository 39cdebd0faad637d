"""Reader for document collections exported as JSON Lines files."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from larder.functions.expressions import first_matching_label
from larder.sources.catalog import SCHEMAS
from larder.storage.table import to_ddl

# A line may have no parsable load_seq, so rejected records are identified by a content hash.
REJECT_ID_EXPR = "xxhash64(*)"

_CORRUPT_RECORD_COLUMN = "unreadable_line"
_IDENTITY_COLUMNS = ("load_seq", "_id", "update_ts")


def read_export(
    reader: DataFrameReader | DataStreamReader, path: str, source: str
) -> DataFrame:
    """Read a collection's export with its declared schema.

    ``problem`` flags corrupt records, whose raw text is kept in ``unreadable_line``, and
    documents that are missing a field needed to identify their version.
    """
    schema = to_ddl({**SCHEMAS[source], _CORRUPT_RECORD_COLUMN: "string"})
    reader = reader.schema(schema).options(
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        allowSingleQuotes=False,
    )
    rules = {"unreadable": f"{_CORRUPT_RECORD_COLUMN} IS NOT NULL"}
    rules |= {
        f"{name.lstrip('_')}_null": f"{name} IS NULL" for name in _IDENTITY_COLUMNS
    }
    return reader.json(path).selectExpr(
        "*", f"{first_matching_label(rules)} AS problem"
    )
