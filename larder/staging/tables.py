"""Table definitions for the staging layer."""

from larder.sources.catalog import DOCUMENT_SOURCES, SCHEMAS, get_sequence_column
from larder.storage.table import TableSpec

STAGED_RANKS = TableSpec(
    "staging/bonus_ranks",
    SCHEMAS["bonus_ranks"],
    key=("id",),
    defaults={"bonus_percent": "0", "min_payment_threshold": "0"},
)
STAGED_ACCOUNTS = TableSpec("staging/bonus_users", SCHEMAS["bonus_users"], key=("id",))

# The full, deduplicated version history of each source. The star schema is loaded from these.
LOG_TABLES = {
    source: TableSpec(
        f"staging/{source}", SCHEMAS[source], key=(get_sequence_column(source),)
    )
    for source in (
        *DOCUMENT_SOURCES,
        "bonus_outbox",
        "courier_records",
        "delivery_records",
    )
}

STAGED_TABLES = {
    **LOG_TABLES,
    "bonus_ranks": STAGED_RANKS,
    "bonus_users": STAGED_ACCOUNTS,
}

STAGED_EVENTS, LATE_EVENTS = (
    TableSpec(f"staging/{name}", SCHEMAS["bonus_outbox"], key=("id",))
    for name in ("bonus_events", "bonus_events_late")
)


def _build_envelope_spec(name: str, **extra_columns: str) -> TableSpec:
    columns = {
        "object_id": "string",
        "id": "bigint",
        "load_seq": "bigint",
        **extra_columns,
        "update_ts": "timestamp_ntz",
        "object_value": "string",
    }
    return TableSpec(
        f"staging/{name}",
        columns,
        key=("object_id",),
        monthly_by="update_ts",
        surrogate=True,
    )


# The latest version of each object as JSON, for consumers that need current documents.
COLLECTIONS = {
    "users": "user_docs",
    "restaurants": "restaurant_docs",
    "orders": "order_docs",
}
DOCUMENT_ENVELOPES = {
    name: _build_envelope_spec(f"latest_{name}") for name in COLLECTIONS
}
COURIER_ENVELOPES = _build_envelope_spec("latest_couriers")
DELIVERY_ENVELOPES = _build_envelope_spec("latest_deliveries", delivery_id="string")
