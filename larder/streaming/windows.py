"""Payment volume over one-hour windows that slide every 15 minutes."""

from pyspark.sql import DataFrame

from larder.decoding.payments import sum_over_lines, valid_payments
from larder.functions.expressions import alias_expressions
from larder.functions.money import TOTAL
from larder.functions.times import truncate_to_month, time_bucket_start, time_bucket
from larder.operators.merge import insert_missing, upsert, within
from larder.storage.scratch import materialize
from larder.storage.table import TableSpec
from larder.storage.warehouse import Warehouse

_SLOT_SECONDS = 15 * 60
_SLOTS_PER_WINDOW = 4
_AMOUNT_COLUMNS = dict.fromkeys(("product_cost", "bonus_payment", "bonus_grant"), TOTAL)

# One row per processed event, so that duplicates are detected however late they arrive.
PAYMENT_TOTALS = TableSpec(
    "reports/payment_totals",
    {"event_id": "bigint", "slot": "bigint", **_AMOUNT_COLUMNS, "event_month": "date"},
    key=("event_id",),
    partition_by=("event_month",),
    fixed_partitions=True,
)

PAYMENT_WINDOWS = TableSpec(
    "reports/payment_windows",
    {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "payments": "bigint",
        **_AMOUNT_COLUMNS,
    },
    key=("window_start",),
    monthly_by="window_start",
)


def merge_payment_windows(warehouse: Warehouse, outbox: DataFrame) -> None:
    """Persist new payments and recompute only the windows that contain them."""
    payments = materialize(
        valid_payments(outbox)
        .selectExpr(
            "event_id",
            f"{time_bucket('event_ts', _SLOT_SECONDS)} AS slot",
            *(
                f"{sum_over_lines(f'line.{name}')} AS {name}"
                for name in _AMOUNT_COLUMNS
            ),
            f"{truncate_to_month('event_ts')} AS event_month",
        )
        .distinct()
    )
    totals_table = warehouse.table(PAYMENT_TOTALS)
    insert_missing(totals_table, payments)

    max_offset = _SLOTS_PER_WINDOW - 1
    window_starts_expr = f"explode(sequence(slot - {max_offset}, slot)) AS first_slot"
    affected_windows = payments.selectExpr(window_starts_expr).distinct()
    required_slots = (
        payments.selectExpr(
            f"explode(sequence(slot - {max_offset}, slot + {max_offset})) AS slot"
        )
        .distinct()
        .selectExpr(
            "slot",
            f"{truncate_to_month(time_bucket_start('slot', _SLOT_SECONDS))} AS event_month",
        )
    )
    windows = (
        within(required_slots)(totals_table)
        .selectExpr(window_starts_expr, *_AMOUNT_COLUMNS)
        .groupBy("first_slot")
        .agg(
            *alias_expressions(
                payments="count(*)",
                **{name: f"sum({name})" for name in _AMOUNT_COLUMNS},
            )
        )
        .join(affected_windows, "first_slot", "left_semi")
        .selectExpr(
            f"{time_bucket_start('first_slot', _SLOT_SECONDS)} AS window_start",
            f"{time_bucket_start(f'first_slot + {_SLOTS_PER_WINDOW}', _SLOT_SECONDS)} AS window_end",
            "*",
        )
    )
    upsert(warehouse.table(PAYMENT_WINDOWS), windows)
