"""The warehouse: a root folder containing every layer's tables, rejected rows and cursors."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators.merge import insert_missing
from larder.storage.cursors import Cursors
from larder.storage.files import Folder
from larder.storage.scratch import create_session_folder
from larder.storage.table import DECLARATION_FILE, Table, TableSpec


def build_rejects_spec(load_name: str) -> TableSpec:
    """Build the table spec for a load's rejected rows."""
    columns = {
        "row_id": "bigint",
        "position": "int",
        "reason": "string",
        "record": "string",
    }
    return TableSpec(f"{load_name}_rejects", columns, key=("row_id", "position"))


class Warehouse:
    """Tables and cursors under ``root``, which defaults to a session-scoped temporary folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = (
            Folder(spark, root) if root else create_session_folder(spark, "warehouse")
        )
        self.root = self.folder.path
        self.cursors = Cursors(self.folder)
        self._tables: dict[str, Table] = {}

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, cached by name."""
        return self._tables.setdefault(spec.name, Table(self.folder, spec))

    def stored_tables(self) -> list[Table]:
        """List all tables in the warehouse, regardless of which job created them."""
        stored_specs = map(
            self.folder.read_json, self.folder.matches(f"*/*/{DECLARATION_FILE}")
        )
        return [
            self.table(TableSpec.from_json(spec_json)) for spec_json in stored_specs
        ]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(spec).read()

    def versions(self, *specs: TableSpec) -> dict[str, int]:
        """Return current versions by table name, for use as a downstream load's cursor."""
        return {spec.name: self.table(spec).version() for spec in specs}

    def reject(
        self,
        load_name: str,
        df: DataFrame,
        row_id: str = "load_seq",
        position: str = "0",
    ) -> int:
        """Quarantine rows with a non-null ``problem``, recording the reason and the row as JSON.

        ``row_id`` and ``position`` identify the source row and the entry within it, so that a
        retried load doesn't write duplicate rejects.
        """
        rejected_df = df.where("problem IS NOT NULL").selectExpr(
            f"{row_id} AS row_id",
            f"{position} AS position",
            "problem AS reason",
            "to_json(struct(* EXCEPT (problem))) AS record",
        )
        return insert_missing(
            self.table(build_rejects_spec(load_name)), rejected_df.distinct()
        )


class LoadedWarehouse(Warehouse):
    """A warehouse used as job input: reading a missing table raises instead of returning no rows."""

    def read(self, spec: TableSpec) -> DataFrame:
        if not self.table(spec).exists():
            raise FileNotFoundError(f"{spec.name} was never loaded into {self.root}")
        return super().read(spec)
