"""Copy-on-write keyed tables, stored as Parquet folders and tracked by an atomic pointer.

A write creates one new folder per partition and then commits by updating the table's pointer. New
keys are appended, while updating or deleting a row rewrites the folder that contains it. Reads are
therefore plain scans, and a failed write leaves the table unchanged. Files are never overwritten or
deleted, and only one writer at a time is supported.
"""

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import lru_cache
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from larder.functions.expressions import alias_expressions
from larder.functions.times import truncate_to_month
from larder.operators.joins import KeySketch, key_filter, sparse_join, union_all
from larder.operators.parallelism import estimate_size_bytes
from larder.operators.surrogates import (
    assign_surrogate_ids,
    assign_surrogate_ids_by_group,
    can_fill_buckets,
)
from larder.storage.files import Folder, AtomicPointer
from larder.storage.scratch import (
    COMPACT_FILES,
    materialize_with_metrics,
    scratch_scope,
)

log = logging.getLogger(__name__)

DECLARATION_FILE = "_declaration.json"

# Metadata columns: the folder containing a row, the version that last modified it, and the
# delete flag of a change record.
FOLDER_COLUMN = "_folder"
VERSION_COLUMN = "_version"
DELETED_COLUMN = "_deleted"

# Up to this size, joining the whole table is cheaper than pruning it first.
SMALL_TABLE_BYTES = 32 << 20

# Spark's partition folder name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {type_name}" for name, type_name in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key and partitioning.

    Attributes:
        name: The table's path within the warehouse, as ``layer/table``.
        columns: Column names and types, in order.
        key: The primary key columns.
        partition_by: Date or numeric partition columns.
        fixed_partitions: Whether a key always stays in the partition it was first written to.
        monthly_by: A time column from which a hidden month partition is derived.
        surrogate: Whether the warehouse generates the ``id`` column as a surrogate key.
        defaults: Default values for columns missing from a write.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    fixed_partitions: bool = False
    monthly_by: str | None = None
    surrogate: bool = False
    defaults: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_json(cls, fields: Mapping[str, Any]) -> "TableSpec":
        """Deserialize a spec from its stored JSON fields."""
        return cls(
            **{
                **fields,
                **{name: tuple(fields[name]) for name in ("key", "partition_by")},
            }
        )

    @property
    def short_name(self) -> str:
        """The table name without the layer prefix."""
        return self.name.rpartition("/")[2]

    @property
    def supplied(self) -> list[str]:
        """The input columns of a load, excluding any generated surrogate key."""
        return [name for name in self.columns if not (self.surrogate and name == "id")]

    def typed(self, rows: DataFrame, names: Iterable[str]) -> list[str]:
        """Build expressions that cast columns to their declared types, defaulting missing ones."""
        input_columns = set(rows.columns)
        defaults = {
            name: value
            for name, value in self.defaults.items()
            if name not in input_columns
        }
        return [
            f"CAST({defaults.get(name, name)} AS {self.columns[name]}) AS {name}"
            for name in names
        ]


class TableState(NamedTuple):
    """A table snapshot: its version, active folders and highest assigned surrogate id."""

    version: int = 0
    folders: Sequence[str] = ()
    last_id: int = 0


def _parse_folder_version(folder: str) -> int:
    return int(folder.removeprefix("write=").partition("_")[0])


def _is_small(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) <= SMALL_TABLE_BYTES


class _WriteBatch(NamedTuple):
    """Rows to write, and whether they are already clustered by table partition."""

    rows: DataFrame
    gathered: bool = False


class Table:
    """A table defined by a ``TableSpec`` and stored in a warehouse folder."""

    def __init__(self, root: Folder, spec: TableSpec):
        self.spark = root.spark
        self.spec = spec
        self._root = root
        self._path = f"{root.path}/{spec.name}"
        self._declaration = f"{spec.name}/{DECLARATION_FILE}"
        self._pointer = AtomicPointer(root, f"{spec.name}/_pointer")
        self._layout = [*spec.partition_by, *(["_month"] if spec.monthly_by else [])]
        self._scan = lru_cache(maxsize=4)(self._scan_folders)
        self._created = False

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self._root.has(self._declaration)

    def create(self) -> None:
        """Persist the spec if the table is new; fail if it exists with a different spec."""
        if self._created:
            return
        spec_json = json.loads(json.dumps(asdict(self.spec)))
        if not self.exists():
            self._root.create_json(self._declaration, spec_json)
        elif self._root.read_json(self._declaration) != spec_json:
            raise ValueError(f"{self.spec.name} was created with another declaration")
        self._created = True

    def state(self) -> TableState:
        """Return the latest committed state."""
        return TableState(**self._pointer.get())

    def version(self) -> int:
        """Return the current version, which counts the writes that changed the table."""
        return self.state().version

    def has_rows(self) -> bool:
        """Return whether the table contains any rows."""
        return bool(self.state().folders)

    def is_small(self) -> bool:
        """Return whether the table is too small to benefit from scan pruning."""
        return _is_small(self._scan(tuple(self.state().folders)))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self._scan(tuple(self.state().folders)).selectExpr(*self.spec.columns)

    def changed_since(self, version: int) -> DataFrame:
        """Return the current rows that were inserted or updated after ``version``."""
        newer_folders = tuple(
            folder
            for folder in self.state().folders
            if _parse_folder_version(folder) > version
        )
        return (
            self._scan(newer_folders)
            .where(f"{VERSION_COLUMN} > {version:d}")
            .selectExpr(*self.spec.columns)
        )

    def read_near(self, rows: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Read a superset of the stored rows matching ``rows`` by ``on`` (default: the primary key).

        Use this only before an exact join with an increment. It prefilters the scan of a large
        table, so that the join shuffles about as many stored rows as the increment has.
        """
        return (
            self.read() if self.is_small() else self._filter_for(rows, on)(self.read())
        )

    def located(
        self, probe_df: DataFrame | None = None, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Read rows with their ``_folder``, optionally pruned to possible matches for ``probe_df``.

        Pruning a large table scans only the ``on`` columns, then reads just the matching folders.
        """
        stored_df = self._located(self.state().folders)
        if probe_df is None or self.is_small():
            return stored_df
        prefilter = self._filter_for(probe_df, on)
        matches = prefilter(stored_df).select(FOLDER_COLUMN).distinct().collect()
        return prefilter(self._located(sorted(row[FOLDER_COLUMN] for row in matches)))

    def pair_up(self, rows: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
        """Split ``rows`` into ``(stored, incoming)`` pairs of DataFrames that may share keys.

        The stored side includes ``_folder``. On a large table, rows that are definitely new are
        paired with an empty DataFrame, so they avoid a shuffle join.
        """
        stored_df = self.located()
        if self.is_small():
            return [(stored_df, rows)]
        prefilter = self._filter_for(rows, None)
        sketch = KeySketch.of(prefilter(stored_df), self.spec.key, [FOLDER_COLUMN])
        stored_df = prefilter(self._located(sorted(sketch.noted[FOLDER_COLUMN])))
        return [(stored_df, sketch.near(rows)), (self._located(()), sketch.apart(rows))]

    def append(self, rows: DataFrame) -> int:
        """Append rows whose keys are known to be new, and return the number written."""
        state = self.state()
        return self._write(
            state, [_WriteBatch(self._stamped(rows, state))], kept=state.folders
        )

    def insert(self, rows: DataFrame) -> int:
        """Like ``append``, but also assign surrogate ids if the table uses them."""
        if not self.spec.surrogate:
            return self.append(rows)
        state = self.state()
        rows = self._stamped(rows.selectExpr("NULL AS id", *self.spec.supplied), state)
        batch_with_ids = self._numbered(rows, state, not _is_small(rows))
        return self._write(state, [batch_with_ids], kept=state.folders)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        state = self.state()
        self._write(state, [_WriteBatch(self._stamped(rows, state))], kept=())

    @scratch_scope()
    def apply(
        self, changes: DataFrame, announce: Callable[[DataFrame], object] | None = None
    ) -> int:
        """Apply inserts, updates and deletes that are unique by key, and return their count.

        Each change carries the ``_folder`` of the row it replaces (null for an insert) and a
        ``_deleted`` flag. Surrogate ids for new keys are assigned here. The ``announce`` callback
        receives the changes before they are committed.
        """
        key_expr = (
            f"concat_ws('', {', '.join(f'string({name})' for name in self.spec.key)})"
        )
        changes, metrics = materialize_with_metrics(
            changes,
            rows="count(*)",
            folders=f"collect_set({FOLDER_COLUMN})",
            # Weight by key size, so that a wide key counts as several narrow ones.
            replaced=f"sum(if({FOLDER_COLUMN} IS NULL, 0, 1 + octet_length({key_expr}) DIV 32))",
        )
        if not metrics["rows"]:
            return 0
        if announce:
            announce(changes)
        state = self.state()
        affected_folders = set(metrics["folders"])
        upserts_df = self._stamped(changes.where(f"NOT {DELETED_COLUMN}"), state)
        batches = [_WriteBatch(upserts_df)]
        if self.spec.surrogate:
            batch_with_ids = self._numbered(
                upserts_df.where("id IS NULL"), state, can_fill_buckets(metrics["rows"])
            )
            batches = [_WriteBatch(upserts_df.where("id IS NOT NULL")), batch_with_ids]
        if affected_folders:
            stored_df = self._scan(tuple(sorted(affected_folders))).selectExpr(
                *upserts_df.columns
            )
            unchanged_df = self._unchanged(stored_df, changes, metrics["replaced"])
            batches.append(_WriteBatch(unchanged_df, gathered=not _is_small(stored_df)))
        self._write(
            state,
            batches,
            kept=[name for name in state.folders if name not in affected_folders],
        )
        return metrics["rows"]

    def superseded(self) -> list[str]:
        """List the folders that the current snapshot doesn't reference, for retention cleanup."""
        all_folders = self._root.matches(
            f"{self.spec.name}/write=*{'/*' * len(self._layout)}"
        )
        active_folders = {
            f"{self.spec.name}/{folder}" for folder in self.state().folders
        }
        return [
            f"{self._root.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _numbered(
        self, rows: DataFrame, state: TableState, may_be_large: bool
    ) -> _WriteBatch:
        spec, clustered_df = self.spec, None
        if self._layout and may_be_large:
            month_exprs = (
                [truncate_to_month(spec.monthly_by)] if spec.monthly_by else []
            )
            partition_exprs = [*spec.partition_by, *month_exprs]
            clustered_df = assign_surrogate_ids_by_group(
                rows, spec.key, state.last_id, partition_exprs
            )
        with_ids_df = (
            assign_surrogate_ids(rows, spec.key, state.last_id)
            if clustered_df is None
            else clustered_df
        )
        return _WriteBatch(with_ids_df.select(*rows.columns), clustered_df is not None)

    def _unchanged(
        self, stored_df: DataFrame, changes: DataFrame, max_keys: int
    ) -> DataFrame:
        key = self.spec.key
        join_condition = expr(
            " AND ".join(f"old.{name} <=> new.{name}" for name in key)
        )

        def anti_join(old: DataFrame, new: DataFrame) -> DataFrame:
            return old.alias("old").join(new.alias("new"), join_condition, "left_anti")

        replaced_keys = changes.where(f"{FOLDER_COLUMN} IS NOT NULL").select(*key)
        return sparse_join(stored_df, replaced_keys, key, max_keys, anti_join)

    def _filter_for(
        self, rows: DataFrame, on: Sequence[str] | None
    ) -> Callable[[DataFrame], DataFrame]:
        on = on or self.spec.key
        prunable_columns = rows.columns if self.spec.fixed_partitions else on
        return key_filter(
            rows,
            on,
            [name for name in self.spec.partition_by if name in prunable_columns],
        )

    def _folder_of_row(self, write: str) -> str:
        partition_segments = "".join(
            f", '/{name}=', ifnull(string({name}), '{_NULL_PARTITION}')"
            for name in self._layout
        )
        return f"concat('write=', {write}{partition_segments})"

    def _located(self, folders: Sequence[str]) -> DataFrame:
        folder_expr = f"{self._folder_of_row('write')} AS {FOLDER_COLUMN}"
        return self._scan(tuple(folders)).selectExpr(*self.spec.columns, folder_expr)

    def _stamped(self, rows: DataFrame, state: TableState) -> DataFrame:
        version_expr = f"{state.version + 1}L AS {VERSION_COLUMN}"
        return rows.selectExpr(*self.spec.typed(rows, self.spec.columns), version_expr)

    def _laid_out(self, batches: Sequence[_WriteBatch]) -> DataFrame:
        """Union the batches, rebalancing the unclustered ones by the partition columns."""
        month_exprs = (
            [f"{truncate_to_month(self.spec.monthly_by)} AS _month"]
            if self.spec.monthly_by
            else []
        )
        clustered_dfs = [
            batch.rows.selectExpr("*", *month_exprs)
            for batch in batches
            if batch.gathered
        ]
        if unclustered_dfs := [batch.rows for batch in batches if not batch.gathered]:
            df = union_all(unclustered_dfs).selectExpr("*", *month_exprs)
            clustered_dfs.append(
                df.hint("rebalance", *self._layout) if self._layout else df
            )
        return union_all(clustered_dfs)

    def _write(
        self, state: TableState, batches: Sequence[_WriteBatch], kept: Sequence[str]
    ) -> int:
        """Write the batches to new folders and commit them together with the ``kept`` folders."""
        self.create()
        spec = self.spec
        write_id = f"{state.version + 1:09d}_{uuid4().hex[:8]}"
        output_df = self._laid_out(batches)
        metric_exprs = alias_expressions(
            rows="count(*)",
            folders=f"collect_set({self._folder_of_row(repr(write_id))})",
            last_id=f"greatest(max(id), {state.last_id})" if spec.surrogate else "0",
        )
        observation = Observation()
        writer = output_df.observe(observation, *metric_exprs).write.options(
            **COMPACT_FILES
        )
        writer.partitionBy(*self._layout).parquet(f"{self._path}/write={write_id}")
        metrics = observation.get
        log.info("%s: wrote %d rows", spec.name, metrics["rows"])
        folders = [*kept, *sorted(metrics["folders"])]
        if folders != list(state.folders):
            new_state = TableState(state.version + 1, folders, metrics["last_id"])
            self._pointer.move(new_state._asdict(), new_state.version)
        return metrics["rows"]

    def _scan_folders(self, folders: tuple[str, ...]) -> DataFrame:
        columns = {**self.spec.columns, VERSION_COLUMN: "bigint", "write": "string"}
        if not folders:
            columns |= {"_month": "date"} if self.spec.monthly_by else {}
            null_exprs = (
                f"CAST(NULL AS {type_name}) AS {name}"
                for name, type_name in columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self._path)
        return reader.parquet(*(f"{self._path}/{folder}" for folder in folders))
