"""Exact monetary arithmetic. Amounts are always decimals, rounded once, half away from zero."""

MONEY = "decimal(14,2)"
TOTAL = "decimal(20,2)"
WIDE_MONEY = "decimal(38,2)"


def round_to_cents(amount: str) -> str:
    """Round an amount to cents, using a type wide enough for a subsequent range check."""
    return f"CAST({amount} AS {WIDE_MONEY})"


def cast_to_total(amount: str) -> str:
    """Cast an amount to the decimal type used for report totals."""
    return f"CAST({amount} AS {TOTAL})"


def total(amount: str) -> str:
    """Build an exact sum aggregate cast to ``TOTAL``, returning 0 for empty or all-null input."""
    return cast_to_total(f"coalesce(sum({amount}), 0)")


def overflows(amount: str, type_name: str = MONEY) -> str:
    """Build a predicate that is true if an amount overflows the given type."""
    return f"({amount} IS NOT NULL AND try_cast({amount} AS {type_name}) IS NULL)"
