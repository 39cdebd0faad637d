"""Payout tables with row validation and a quarantine table for invalid rows."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from larder.functions.expressions import first_matching_label
from larder.functions.money import MONEY, WIDE_MONEY, overflows
from larder.operators.merge import Scope, restate
from larder.quality.rules import MAX_NAME_LENGTH
from larder.session import run_in_parallel
from larder.storage.scratch import materialize, scratch_scope
from larder.storage.table import TableSpec
from larder.storage.warehouse import Warehouse

_WIDENED_TYPES = {MONEY: WIDE_MONEY, "int": "bigint"}


@dataclass(frozen=True)
class Mart:
    """A stored payout table.

    Measures must be non-negative and fit their types, and the payee name must be short enough for
    payment systems. An existing row keeps its payee name when its measures are updated.
    """

    table: TableSpec
    payee_name: str
    measures: tuple[str, ...]

    @property
    def quarantine(self) -> TableSpec:
        """The quarantine table spec, with a ``reason`` and wider types for overflowing amounts."""
        columns = self.table.columns
        widened = {name: _WIDENED_TYPES[columns[name]] for name in self.measures}
        return replace(
            self.table,
            name=f"{self.table.name}_quarantine",
            columns={**columns, **widened, "reason": "string"},
            partition_by=(),
        )

    def checked(self, df: DataFrame) -> DataFrame:
        """Add a ``reason`` column naming the first failed validation rule, null for valid rows."""
        rules = {"name_length": f"length({self.payee_name}) > {MAX_NAME_LENGTH}"}
        for name in self.measures:
            rules[f"{name}_negative"] = f"{name} < 0"
            rules[f"{name}_overflow"] = overflows(name, self.table.columns[name])
        return df.selectExpr("*", f"{first_matching_label(rules)} AS reason")

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the valid rows, cast to the mart's schema."""
        valid_df = self.checked(df).where("reason IS NULL")
        return valid_df.selectExpr(*self.table.typed(valid_df, self.table.supplied))

    @scratch_scope()
    def publish(self, warehouse: Warehouse, df: DataFrame, scope: Scope) -> None:
        """Validate ``df`` and write it in place of the mart rows selected by ``scope``."""
        self.store(warehouse, materialize(self.checked(df)), scope)

    def store(self, warehouse: Warehouse, checked_df: DataFrame, scope: Scope) -> None:
        """Replace the rows selected by ``scope`` in both the mart and its quarantine table.

        A row can move between the tables when its totals change, and is deleted from both if it is
        missing from ``checked_df``.
        """
        valid_df = checked_df.where("reason IS NULL")
        invalid_df = checked_df.where("reason IS NOT NULL")
        run_in_parallel(
            warehouse.spark,
            lambda: restate(
                warehouse.table(self.table), valid_df, scope, keep=[self.payee_name]
            ),
            lambda: restate(warehouse.table(self.quarantine), invalid_df, scope),
        )
