"""Strict parsing of numbers and timestamps from strings.

Spark's built-in casts trim whitespace, accept exponents and fill in partial dates. That is too
lenient for financial data, so input must match a regex first. Malformed or out-of-range values
parse as null.
"""

from larder.functions.money import MONEY

_INTEGER = "-?[0-9]+"
_AMOUNT = "-?[0-9]+([.][0-9]+)?"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION = "([.][0-9]{1,6})?"


def _read(text: str, pattern: str, type_name: str) -> str:
    return rf"if({text} RLIKE r'\A{pattern}\z', try_cast({text} AS {type_name}), NULL)"


def parse_integer(text: str, type_name: str = "bigint") -> str:
    """Parse an integer consisting of an optional minus sign and ASCII digits."""
    return _read(text, _INTEGER, type_name)


def parse_amount(text: str) -> str:
    """Parse a plain decimal string, rounding its exact value to cents."""
    return _read(text, _AMOUNT, MONEY)


def parse_timestamp_seconds(text: str) -> str:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return _read(text, f"{_DATE} {_TIME}", "timestamp_ntz")


def parse_timestamp(text: str) -> str:
    """Like ``parse_timestamp_seconds``, but also accept a ``T`` separator and microseconds."""
    return _read(text, f"{_DATE}[ T]{_TIME}{_FRACTION}", "timestamp_ntz")
