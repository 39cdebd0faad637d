"""Parse fields from JSON strings and serialize typed documents to JSON."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from larder.functions.expressions import struct_of
from larder.functions.money import MONEY
from larder.functions.text import parse_amount, parse_integer

# Maps field names to types: string, an integer type, MONEY, or [fields] for an array of objects.
Fields = Mapping[str, "str | list[Fields]"]

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'misfit')"
)
_TO_JSON_OPTIONS = (
    "map('ignoreNullFields', 'false', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss')"
)

# Java regexes for JSON fragments. Possessive quantifiers prevent stack overflows on any payload.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_VALID_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_VALID_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,\]}])"
_COLON_AFTER_KEY = r":(?<!\d:)\s*+"
_UP_TO_NUMBER = rf'\G((?:[^"\d-]++|{_STRING})*+)'
_UP_TO_FIELD_VALUE = rf'\G((?:[^":]++|{_STRING}|:(?!\s*+["\d-]))*+:\s*+)'

# ``from_json`` reads an unquoted number into a string field via a double, which is lossless only
# for integers and typical prices. It also parses quoted numbers leniently in decimal fields.
_SAFE_NUMBER = r"(?:0|-?[1-9]\d{0,40}+|-?\d{1,7}+\.(?:\d[1-9]|\d))[\s,}]"
_UNSAFE_NUMBER = rf"(?=[-\d])(?!{_SAFE_NUMBER})"
_QUOTED_NUMBER = r'"(?:[-+.,eE\p{Nd}]++|\\u....)++"'

# Randomized so that it can't collide with a field name in any payload.
_SENTINEL = f"mark_{uuid4().hex}"

# Spark's JSON parser hits its nesting limit at twice this depth.
_LAYER_DEPTH = 450
_FROM_BRACKET = rf'(?s).(?:[^"\[\]{{}}]++|{_STRING})*+'


def preserve_number_literals(text: str) -> str:
    """Quote JSON numbers when needed so that ``from_json`` reads them into strings verbatim."""
    quoted = f"""regexp_replace({text}, r'{_UP_TO_NUMBER}{_VALID_NUMBER}', '$1"$2"')"""
    return f"if({text} RLIKE r'{_COLON_AFTER_KEY}{_UNSAFE_NUMBER}', {quoted}, {text})"


def _wrap_with_sentinel(text: str) -> str:
    """Wrap JSON text in a two-element array whose second element is a sentinel.

    Spark's JSON parsers ignore anything after the first value. Once wrapped, input with trailing
    content fails to parse as a (value, sentinel) pair, even if it closes the array itself.
    """
    return f"""concat('[', {text}, ',{{"{_SENTINEL}":""}}]')"""


def _unwrap_sentinel_pair(pair: str, fields: Fields) -> str:
    first = f"get({pair}, 0)"
    is_pair = f"size({pair}) = 2 AND {first} IS NOT NULL AND get({pair}, 1).{_SENTINEL} IS NOT NULL"
    return f"if({is_pair}, {struct_of(f'{first}.{name} AS {name}' for name in fields)}, NULL)"


def _limit_nesting_depth(text: str) -> str:
    """Hoist a JSON object's deeply nested values into a separate field, one layer at a time.

    This lets the parser validate the entire input regardless of its nesting depth.
    """
    is_opening = "left(piece, 1) IN ('[', '{')"
    is_closing = "left(piece, 1) IN (']', '}')"
    depth = f"it.depth + int({is_opening}) - int({is_closing})"
    outer_layers = "slice(it.open, {}, size(it.open))"

    def build_state(open_layers: str, hoisted: str = "it.moved") -> str:
        return (
            f"named_struct('depth', {depth}, 'open', {open_layers}, 'moved', {hoisted})"
        )

    push_layer = build_state("array(piece) || it.open")
    pop_layer = build_state(
        f"array(it.open[1] || '[]' || substr(piece, 2)) || {outer_layers.format(3)}",
        "it.moved || ',' || it.open[0] || left(piece, 1)",
    )
    depth_limited = f"""aggregate(
        regexp_extract_all({text}, r'{_FROM_BRACKET}', 0),
        named_struct('depth', 0, 'open', array(''), 'moved', ''),
        (it, piece) -> CASE
            WHEN {is_opening} AND ({depth}) % {_LAYER_DEPTH} = 0 THEN {push_layer}
            WHEN {is_closing} AND it.depth % {_LAYER_DEPTH} = 0 AND size(it.open) > 1 THEN {pop_layer}
            ELSE {build_state(f"array(it.open[0] || piece) || {outer_layers.format(2)}")} END,
        it -> if(size(it.open) > 1 OR it.moved = '', {text}, overlay(
            it.open[0] PLACING '{{"":[0' || it.moved || '],'
            FROM instr(it.open[0], '{{') FOR 1)))"""
    bracket_count = rf"regexp_count({text}, r'[\[{{]')"
    may_be_deep = f"octet_length({text}) > {4 * _LAYER_DEPTH} AND {bracket_count} > {2 * _LAYER_DEPTH}"
    return f"if({may_be_deep}, {depth_limited}, {text})"


def _let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating the value only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _struct_type(fields: Fields, leaf_type: str | None = None) -> str:
    def to_ddl(field_type: str | list[Fields]) -> str:
        return (
            f"array<{_struct_type(field_type[0], leaf_type)}>"
            if isinstance(field_type, list)
            else leaf_type or field_type
        )

    return f"struct<{', '.join(f'{name} {to_ddl(field_type)}' for name, field_type in fields.items())}>"


def _parse_fields_strictly(raw_struct: str, fields: Fields) -> str:
    def parse_field(name: str, field_type: str | list[Fields]) -> str:
        text = f"{raw_struct}.{name}"
        if isinstance(field_type, list):
            return f"transform({text}, {name} -> {_parse_fields_strictly(name, field_type[0])})"
        if field_type == "string":
            return text
        return (
            parse_amount(text)
            if field_type == MONEY
            else parse_integer(text, field_type)
        )

    parsed_struct = struct_of(
        f"{parse_field(name, field_type)} AS {name}"
        for name, field_type in fields.items()
    )
    return f"if({raw_struct} IS NULL, NULL, {parsed_struct})"


def with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column for an expensive expression, evaluating it only once per row.

    The optimizer inlines a projected expression into every filter that references it, but does not
    inline the output of a generator such as ``explode``.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def with_parsed_json(df: DataFrame, json_column: str, fields: Fields) -> DataFrame:
    """Add a ``doc`` struct with the given fields parsed from the JSON object in ``json_column``.

    Each field is parsed from its literal text, quoted or not, using the ``functions.text`` rules.
    For duplicate keys, the last value wins. ``doc`` is null unless the input is exactly one JSON
    object.

    Most payloads contain only simple, unquoted numbers and take a fast path: Spark's typed parser
    returns the same values in half the time. Other payloads, and any that fail on the fast path,
    fall back to being read as strings and parsed field by field.
    """
    needs_fallback = f"{json_column} RLIKE r'{_COLON_AFTER_KEY}(?:{_UNSAFE_NUMBER}|{_QUOTED_NUMBER})'"
    fields_with_sentinel = {**fields, _SENTINEL: "string"}
    fast_path_pair = (
        f"""from_json(concat('{{"{_SENTINEL}":', {_wrap_with_sentinel(json_column)}, '}}'),"""
        f" '{_SENTINEL} array<{_struct_type(fields_with_sentinel)}>, misfit string', {_STRICT_JSON_OPTIONS})"
    )
    string_schema_args = f"'array<{_struct_type(fields_with_sentinel, 'string')}>', {_STRICT_JSON_OPTIONS}"
    parsed = f"from_json({_wrap_with_sentinel(preserve_number_literals('flat'))}, {string_schema_args})"
    string_pair = _let("flat", _limit_nesting_depth(json_column), parsed)
    fallback_pair = f"transform({string_pair}, texts -> {_parse_fields_strictly('texts', fields_with_sentinel)})"
    doc = (
        "if(_quick IS NOT NULL AND _quick.misfit IS NULL,"
        f" {_unwrap_sentinel_pair(f'_quick.{_SENTINEL}', fields)},"
        f" {_let('pair', fallback_pair, _unwrap_sentinel_pair('pair', fields))})"
    )
    fast_path_df = with_column_evaluated_once(
        df, "_quick", f"if({needs_fallback}, NULL, {fast_path_pair})"
    )
    return with_column_evaluated_once(fast_path_df, "doc", doc).drop("_quick")


def blank_json_values(text: str) -> str:
    """Mask string and numeric field values. The result is valid JSON only if ``text`` is."""
    # Group 2 captures a string's opening quote, so strings become "0" and numbers become 0.
    value_pattern = f'(?:("){_VALID_STRING_BODY}"|{_VALID_NUMBER})'
    return f"regexp_replace({text}, r'{_UP_TO_FIELD_VALUE}{value_pattern}', '$1$20$2')"


def _sort_nested_fields(value: str, data_type: DataType, depth: int = 0) -> str:
    if isinstance(data_type, ArrayType):
        item = f"item{depth}"
        sorted_item = _sort_nested_fields(item, data_type.elementType, depth + 1)
        return f"transform({value}, {item} -> {sorted_item})"
    if isinstance(data_type, StructType):
        return f"if({value} IS NULL, NULL, {_build_sorted_struct(data_type, f'{value}.', depth)})"
    return value


def _build_sorted_struct(schema: StructType, prefix: str = "", depth: int = 0) -> str:
    fields = (
        f"{_sort_nested_fields(f'{prefix}`{name}`', schema[name].dataType, depth)} AS `{name}`"
        for name in sorted(schema.names)
    )
    return f"struct({', '.join(fields)})"


def to_canonical_json(schema: StructType) -> str:
    """Serialize the columns in ``schema`` to a JSON object.

    Keys are sorted, nulls are preserved and timestamps have second precision.
    """
    return f"to_json({_build_sorted_struct(schema)}, {_TO_JSON_OPTIONS})"
