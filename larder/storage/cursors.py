"""Persisted cursors that track each incremental load's high-water mark.

A load writes its data before committing its cursor. If it fails in between, the next run
reprocesses the same rows, which is safe because every merge is idempotent.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import cache
from typing import Any

from pyspark.sql import DataFrame

from larder.functions.expressions import literal
from larder.operators.batching import (
    Position,
    find_batch_end,
    split_by_id_range,
    filter_after_cursor,
)
from larder.storage.files import Folder, AtomicPointer

CURSORS = "cursors"

# State keys for the cursor position, and the initial positions staging uses when none is saved.
LAST_ID = "last_loaded_id"
LAST_TIME = "last_loaded_ts"
START_ID = -1
START_TIME = datetime(2022, 1, 1)


class Cursors:
    """Stores each workflow's cursor state as JSON."""

    def __init__(self, root: Folder):
        self._pointer = cache(
            lambda workflow: AtomicPointer(root, f"{CURSORS}/{workflow}")
        )

    def get(self, workflow: str) -> dict[str, Any]:
        """Return a workflow's state, or an empty dict if it has never run."""
        state = self._pointer(workflow).get()
        if LAST_TIME in state:
            state[LAST_TIME] = datetime.fromisoformat(state[LAST_TIME])
        return state

    def save(self, workflow: str, **values: Any) -> None:
        """Merge ``values`` into a workflow's state, preserving the other keys."""
        saved_state = self.get(workflow)
        state = {**saved_state, **values}
        if state == saved_state:
            return
        if LAST_TIME in state:
            state[LAST_TIME] = state[LAST_TIME].isoformat(sep=" ")
        self._pointer(workflow).move(state)

    def unread(self, workflow: str, source: DataFrame, column: str) -> DataFrame:
        """Return the rows after a workflow's id cursor, for loads that set their own end position."""
        return filter_after_cursor(source, column, self.get(workflow).get(LAST_ID))

    def increment(
        self,
        workflow: str,
        source: DataFrame,
        column: str,
        *,
        start: Position | None = None,
        size: int | None = None,
    ) -> "Increment":
        """Return the increment of ``source`` whose id or timestamp ``column`` is after the cursor.

        Without a saved cursor, read after ``start``, or read everything if it is unset. ``size``
        limits the batch to that many of the earliest positions, so ties are never split.
        """
        cursor_key = (
            LAST_TIME if dict(source.dtypes)[column] == "timestamp_ntz" else LAST_ID
        )
        after = self.get(workflow).get(cursor_key, start)
        unread_df = filter_after_cursor(source, column, after)
        end = find_batch_end(unread_df.select(column), column, size)
        batch_df = (
            unread_df.limit(0)
            if end is None
            else unread_df.where(f"{column} <= {literal(end)}")
        )
        return Increment(batch_df, column, after, end, self, workflow, cursor_key)


@dataclass(frozen=True)
class Increment:
    """A pending batch of source rows in the cursor range ``(after, end]``."""

    rows: DataFrame
    column: str
    after: Position | None
    end: Position | None
    cursors: Cursors
    workflow: str
    setting_name: str

    @property
    def is_empty(self) -> bool:
        """Whether the source had no new rows."""
        return self.end is None

    def parts(self, num_batches: int) -> list[DataFrame]:
        """Split the rows into ``num_batches`` ascending id ranges; return no batches if empty."""
        return (
            []
            if self.is_empty
            else split_by_id_range(self.rows, self.column, num_batches)
        )

    def commit(self, **values: Any) -> None:
        """Advance the cursor past these rows and save any additional ``values`` with it."""
        cursor_update = {} if self.is_empty else {self.setting_name: self.end}
        self.cursors.save(self.workflow, **cursor_update, **values)
