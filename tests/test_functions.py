"""Tests for strict text and JSON parsing and time arithmetic. Malformed payloads are synthetic."""

import json
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product
from random import Random

import pytest
from larder.functions.money import MONEY
from larder.functions.payloads import (
    to_canonical_json,
    blank_json_values,
    with_parsed_json,
)
from larder.functions.text import (
    parse_amount,
    parse_integer,
    parse_timestamp_seconds,
    parse_timestamp,
)
from larder.functions.times import (
    calendar_parts,
    truncate_to_second,
    previous_month,
    seconds_between,
)
from larder.quality.monitors import profile_payload_fields
from tests.made_up import at, event
from tests.support import to_multiset, make_df, make_source_df


def evaluate_expression(spark, expression, inputs, schema="x string"):
    df = make_df(spark, schema, [(value,) for value in inputs]).selectExpr(
        "x", expression
    )
    return dict(df.collect())


def test_parse_integer_accepts_only_plain_integers_in_range(spark):
    valid = {"007": 7, "-0": 0, "2147483647": 2147483647, "-2147483648": -2147483648}
    invalid = dict.fromkeys(
        ["2147483648", "4.0", "+4", " 4", "4\n", "٣", "1e2", "", "-", None]
    )
    expected = valid | invalid
    assert evaluate_expression(spark, parse_integer("x", "int"), expected) == expected


def test_parse_amount_rounds_half_away_from_zero(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0.00" + "4" + "9" * 60: "0",
        "12": "12",
    }
    invalid = dict.fromkeys(["999999999999.995", "1.", ".5", "1,5", "1e2", "NaN"])
    expected = {text: Decimal(value) for text, value in valid.items()} | invalid
    assert evaluate_expression(spark, parse_amount("x"), expected) == expected


def test_timestamp_parsers_reject_invalid_or_incomplete_values(spark):
    strict = {"2022-03-13 02:30:00": at("2022-03-13 02:30")}
    lenient = {
        text: at(text) for text in ("2022-10-01T10:00:00", "2022-10-01 10:00:00.000001")
    }
    invalid = dict.fromkeys(
        [
            "2022-02-30 10:00:00",
            "2022-10-01 24:00:00",
            "0000-01-01 00:00:00",
            "2022-10-01",
        ]
        + ["2022-10-01 10:00:00Z", "2022-10-01 10:00:00.1234567", "2022-1-1 10:00:00"]
    )
    cases = strict | lenient | invalid
    assert evaluate_expression(spark, parse_timestamp("x"), cases) == cases
    assert evaluate_expression(
        spark, parse_timestamp_seconds("x"), cases
    ) == cases | dict.fromkeys(lenient)


def test_time_arithmetic_ignores_session_timezone_and_rounds_down(spark):
    times = [
        at("2022-03-13 02:30:00.999999"),
        at("1969-12-31 23:59:59.5"),
        at("9999-12-31 23:59"),
    ]
    truncated = evaluate_expression(
        spark, truncate_to_second("x"), times, "x timestamp_ntz"
    )
    assert truncated == {time: time.replace(microsecond=0) for time in times}
    epoch_seconds = seconds_between("TIMESTAMP_NTZ '1970-01-01'", "x")
    assert (
        evaluate_expression(spark, epoch_seconds, times, "x timestamp_ntz")[times[1]]
        == -1
    )
    parts_df = spark.range(1).selectExpr(
        *calendar_parts("TIMESTAMP_NTZ '2022-03-13 02:30:00'")
    )
    assert tuple(parts_df.first()) == (2022, 3, 13, "02:30:00", date(2022, 3, 13))


def test_previous_month_crosses_year_boundary():
    assert previous_month(datetime(2023, 1, 31, 23)) == date(2022, 12, 1)


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def parse_payload_in_python(text):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_number(value, pattern, bound):
        if not isinstance(value, str) or not re.fullmatch(pattern, value):
            return None
        rounded = Decimal(value).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=99)
        )
        return rounded if abs(rounded) < bound else None

    try:
        doc = json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    word = doc.get("word")
    return (
        parse_number(doc.get("count"), "-?[0-9]+", 2**31),
        parse_number(doc.get("cost"), r"-?[0-9]+(\.[0-9]+)?", 10**12),
        json.dumps(word) if isinstance(word, bool) else word,
    )


def generate_edge_case_payloads():
    values = (
        "0 -0 7 -7 2.0 2.5 2.50 -0.0 0.05 1234567.89 12345678.905 1e2 1E-2 2147483648 01 1. NaN"
        " 0.00499999999999999999999 999999999999.995 100000000000000000000 true null 'a'"
        r' "7" "2.505" "1e2" "1,5" "+7" "" "n/a" "7" "٣" "1:2.50," "a\":2.50}" "\x"'
    ).split()
    for field, value in product(("count", "cost", "word"), values):
        yield f'{{"{field}": {value}}}'
        yield f'{{ "{field}":5, "other": [1.50, {{"cost": 1e9}}], "{field}" :{value} }}'
        yield f'{{"{field}": {value}, "{field}": 5}}'
        yield f'{{"{field}": 5, "{field}": {value}}}'
    valid = '{"count": 1}'
    yield from (
        valid + suffix
        for suffix in (" ", " x", valid, ",", f",{valid}", "]", "]}", "}")
    )
    yield from (
        "",
        " ",
        "null",
        "5",
        '"text"',
        "{}",
        f"[{valid}]",
        valid[:-1],
        "{1: 2.50}",
    )


def test_json_fields_are_parsed_from_raw_text(spark):
    payloads = set(generate_edge_case_payloads())
    fields = {"count": "int", "cost": MONEY, "word": "string"}
    parsed_df = with_parsed_json(
        make_df(spark, "x string", [(text,) for text in payloads]), "x", fields
    )
    actual = {text: doc and tuple(doc) for text, doc in parsed_df.collect()}
    assert actual == {text: parse_payload_in_python(text) for text in payloads}


JSON_FRAGMENTS = [
    '{"count": 1}',
    "{}",
    *'{}[],:"1 ',
    "null",
    ",null]",
    '"x":',
    '"pair":[',
    "]}",
]


def test_large_payloads_are_parsed_without_truncation(spark):
    text = (
        json.dumps({"pad": ['a "b" \\' * 20_000, *range(20_000)]})[:-1]
        + ', "cost": 1.005}'
    )
    df = make_df(spark, "x string", [(text,)])
    assert with_parsed_json(df, "x", {"cost": MONEY}).first().doc.cost == Decimal(
        "1.01"
    )
    assert json.loads(df.selectExpr(blank_json_values("x")).first()[0])["cost"] == 0


def test_profile_reports_raw_json_types_and_uses_last_duplicate_key(spark):
    text = '{"a": 1, "a": "1", ":1": 1e400, "l": [{"x": null}, [{"y": 1}], {"x": {"z": true}}]}'
    profile_df = profile_payload_fields(
        make_source_df(spark, "bonus_outbox", [event(1, "any", text)])
    )
    assert set(to_multiset(profile_df, "field", "json_type")) == {
        ("a", "string"),
        (":1", "number"),
        ("l", "array"),
        ("l.x", "null"),
        ("l.x", "object"),
    }


def test_canonical_json_sorts_keys_and_keeps_nulls(spark):
    schema = "z timestamp_ntz, a array<struct<y string, b int>>, m struct<k int>"
    df = make_df(
        spark, schema, [(at("2022-03-13 02:30:00.9"), [{"y": "é"}, None], None)]
    )
    assert df.selectExpr(to_canonical_json(df.schema)).first()[0] == (
        '{"a":[{"b":null,"y":"é"},null],"m":null,"z":"2022-03-13 02:30:00"}'
    )
