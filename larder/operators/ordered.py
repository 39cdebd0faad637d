"""Skew-resistant window functions.

``PARTITION BY key ORDER BY time`` sends all rows of a key to one task. Here rows are first range
partitioned into evenly sized slices, so a hot key spans many slices. The window is evaluated per
slice, and one summary row per slice carries state over to the neighbouring slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from larder.functions.expressions import alias_expressions, struct_of
from larder.storage.scratch import materialize

_FRAME_TO_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_TO_PREVIOUS_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function over ``value``, defined by four SQL templates.

    Attributes:
        within: The partial result within the row's own slice.
        summary: The aggregate that summarizes a whole slice.
        carried: The value carried over from the summaries of the key's other slices.
        combined: The final result, computed from ``within`` and ``carried``.
    """

    value: str
    within: str
    summary: str
    carried: str
    combined: str


def _offset_measure(value: str, offset_fn: str, boundary_agg: str) -> WindowMeasure:
    return WindowMeasure(
        f"named_struct('value', {value})",
        within=f"{offset_fn}({{value}}) OVER ({{window}})",
        summary=f"{boundary_agg}({{value}}, {{order}})",
        carried=f"{offset_fn}({{value}}) OVER ({{window}})",
        combined="coalesce({within}, {carried}).value",
    )


def lag_value(value: str) -> WindowMeasure:
    """Return a measure for the previous row's value, null for the first row."""
    return _offset_measure(value, "lag", "max_by")


def lead_value(value: str) -> WindowMeasure:
    """Return a measure for the next row's value, null for the last row."""
    return _offset_measure(value, "lead", "min_by")


def running_sum(value: str) -> WindowMeasure:
    """Return a measure for the sum up to and including the current row, treating nulls as 0."""
    return WindowMeasure(
        value,
        within=f"sum({{value}}) OVER ({{window}} {_FRAME_TO_CURRENT_ROW})",
        summary="sum({value})",
        carried=f"sum({{value}}) OVER ({{window}} {_FRAME_TO_PREVIOUS_ROW})",
        combined="coalesce({within}, 0) + coalesce({carried}, 0)",
    )


def running_count() -> WindowMeasure:
    """Return a measure for the 1-based row number."""
    return running_sum("1L")


def running_max(value: str) -> WindowMeasure:
    """Return a measure for the maximum up to and including the current row."""
    return WindowMeasure(
        value,
        within=f"max({{value}}) OVER ({{window}} {_FRAME_TO_CURRENT_ROW})",
        summary="max({value})",
        carried=f"max({{value}}) OVER ({{window}} {_FRAME_TO_PREVIOUS_ROW})",
        combined="greatest({within}, {carried})",
    )


def preceding_max(value: str) -> WindowMeasure:
    """Return a measure for the maximum over all preceding rows, null for the first row."""
    return replace(
        running_max(value),
        within=f"max({{value}}) OVER ({{window}} {_FRAME_TO_PREVIOUS_ROW})",
    )


def last_non_null(value: str) -> WindowMeasure:
    """Return a measure for the last non-null value up to and including the current row."""
    return WindowMeasure(
        value,
        within=f"last({{value}}, true) OVER ({{window}} {_FRAME_TO_CURRENT_ROW})",
        summary="max_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)",
        carried=f"last({{value}}, true) OVER ({{window}} {_FRAME_TO_PREVIOUS_ROW})",
        combined="coalesce({within}, {carried})",
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows range partitioned into ordered slices. Build it with ``order_within_key``.

    ``last_keys`` holds the last key of each slice; only these keys can span multiple slices.
    ``placed`` indicates whether each slice is already in its own partition.
    """

    sliced: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    slices: int
    last_keys: DataFrame
    placed: bool = False

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.sliced.drop("_slice")

    def where(self, condition: str) -> "OrderedRows":
        """Filter rows; measures added afterwards see only the remaining rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def annotate(self, **measures: WindowMeasure) -> "OrderedRows":
        """Add one column per measure."""
        partition_columns = [*self.key, "_slice"]
        window = f"PARTITION BY {', '.join(partition_columns)} ORDER BY {', '.join(self.order)}"
        df = self.sliced
        if self.slices > 1:
            if not self.placed:
                df = df.repartitionById(self.slices, "_slice")
            df = df.join(broadcast(self._carried(measures)), partition_columns, "left")
        measure_exprs = (
            measure.combined.format(
                within=measure.within.format(value=measure.value, window=window),
                carried=f"_carried_{name}" if self.slices > 1 else "NULL",
            )
            + f" AS {name}"
            for name, measure in measures.items()
        )
        return replace(
            self,
            sliced=df.selectExpr(*self.sliced.columns, *measure_exprs),
            placed=True,
        )

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute carry-over values for each slice's first and last key: two rows per slice."""
        df, window = self.sliced, "ORDER BY _slice"
        if self.key:
            df = df.join(broadcast(self.last_keys), list(self.key), "left_semi")
            window = f"PARTITION BY {', '.join(self.key)} {window}"
        summary_exprs = {
            name: measure.summary.format(
                value=measure.value, order=struct_of(self.order)
            )
            for name, measure in measures.items()
        }
        carry_exprs = (
            f"{measure.carried.format(value=name, window=window)} AS _carried_{name}"
            for name, measure in measures.items()
        )
        slice_summaries = df.groupBy(*self.key, "_slice").agg(
            *alias_expressions(**summary_exprs)
        )
        return slice_summaries.selectExpr(*self.key, "_slice", *carry_exprs)


def order_within_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> OrderedRows:
    """Order rows within each non-null ``key``, or globally if ``key`` is empty.

    ``order`` must be unique within a key. The slices are materialized, so every later stage sees
    the same partition boundaries, even after a retry.
    """
    sliced = materialize(
        df.repartitionByRange(*key, *order).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    last_keys = (
        sliced.groupBy("_slice")
        .agg(*alias_expressions(_key=f"max({struct_of(key)})"))
        .select("_key.*")
    )
    return OrderedRows(sliced, key, order, len(sliced.inputFiles()), last_keys)
