"""Strict parsing of JSON objects with Spark's built-in parser.

``from_json`` has three limitations that matter here: it cannot distinguish a malformed object from
a field of the wrong type, it accepts a quoted "NaN" as a number, and it ignores trailing text.
Parsing an object into a map of its *literals*, with every quoted string tagged, avoids all three.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from tunelens.functions.columns import ColumnOrName

STRICT_JSON = {"allowSingleQuotes": "false"}

_STRING_TAG = "s"
_QUOTED_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_OR_NUMBER = (
    r'(?s)"((?:[^"\\]++|\\.)*+)"|([-+]?(?:\d[\d.eE+-]*+|NaN|Infinity|INF))'
)
_SPARK_NUMBER_PATTERN = r'\A(?:-?\d[\d.E-]*+|"(?:NaN|-?Infinity)")\z'
_LITERALS_SCHEMA = "map<string,string>"
# This key is untagged, so it cannot collide with any key in the input.
_SENTINEL_KEY = "end"


def parse_leading_object(text: ColumnOrName) -> Column:
    """Parse the JSON object at the start of ``text`` into a map of literals; null if absent."""
    return F.from_json(_tag_strings(text), _LITERALS_SCHEMA, STRICT_JSON)


def parse_single_object(text: ColumnOrName) -> Column:
    """Parse ``text`` into a map of literals; null unless it is exactly one JSON object.

    To reject trailing text, the input is wrapped in an array where a sentinel must come second.
    """
    array_json = F.concat(
        F.lit("["), _tag_strings(text), F.lit(f',{{"{_SENTINEL_KEY}":0}}]')
    )
    parsed = F.from_json(array_json, f"array<{_LITERALS_SCHEMA}>", STRICT_JSON)

    def get_single_object(objects: Column) -> Column:
        return F.when(
            F.map_contains_key(F.get(objects, 1), _SENTINEL_KEY), F.get(objects, 0)
        )

    return F.transform(F.array(parsed), get_single_object)[0]


def has_key(literals_col: str, key: str) -> Column:
    """Return whether the object in ``literals_col`` contains ``key``, regardless of its value."""
    return F.map_contains_key(literals_col, _STRING_TAG + key)


def get_number_field(literals_col: str, key: str, data_type: DataType) -> Column:
    """Return the unquoted number at ``key``; null if missing or not castable to ``data_type``."""
    return F.expr(_number_sql(literals_col, key, data_type))


def has_wrong_type(literals_col: str, numeric_fields: Iterable[StructField]) -> Column:
    """Return whether any field has a non-null value that is not a number of its declared type."""
    mismatch_conditions = (
        f"isnotnull({_literal_sql(literals_col, field.name)})"
        f" AND isnull({_number_sql(literals_col, field.name, field.dataType)})"
        for field in numeric_fields
    )
    return F.expr(" OR ".join(mismatch_conditions))


def object_entries(literals_col: str) -> Column:
    """Return an object's (``key``, ``literal``) structs, keeping the last of any duplicate key."""
    keys = F.map_keys(literals_col)
    entries = F.map_entries(literals_col)

    def is_last(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    def untag(entry: Column) -> Column:
        key = F.substr(entry["key"], F.lit(len(_STRING_TAG) + 1))
        return F.struct(key.alias("key"), entry["value"].alias("literal"))

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.transform(
        F.when(has_duplicates, F.filter(entries, is_last)).otherwise(entries), untag
    )


def json_type(literal: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'array', 'object' or 'null'."""
    types = {
        _STRING_TAG: "string",
        "t": "boolean",
        "f": "boolean",
        "[": "array",
        "{": "object",
    }
    cases = (
        F.when(literal.startswith(prefix), type_name)
        for prefix, type_name in types.items()
    )
    return F.coalesce(*cases, F.nvl2(literal, F.lit("number"), F.lit("null")))


def as_number(literal: Column, data_type: DataType) -> Column:
    """Cast a literal to the numeric ``data_type``; null for JSON strings and failed casts."""
    return F.btrim(literal, F.lit('"')).try_cast(data_type)


def may_be_reformatted_number(parsed_text: Column) -> Column:
    """Return whether a parsed value may be an unquoted number, which Spark reformats."""
    return parsed_text.rlike(_SPARK_NUMBER_PATTERN)


def quote_numbers(text: ColumnOrName) -> Column:
    """Quote every unquoted JSON number so that parsing preserves its original formatting."""
    return F.regexp_replace(text, _STRING_OR_NUMBER, '"$1$2"')


def _number_sql(literals_col: str, key: str, data_type: DataType) -> str:
    # Spark adds quotes to bare NaN and Infinity. Actual strings are tagged, so they still fail.
    return f"""try_cast(btrim({_literal_sql(literals_col, key)}, '"') AS {data_type.simpleString()})"""


def _literal_sql(literals_col: str, key: str) -> str:
    """Build SQL that looks up the literal at ``key``, using the last of any duplicates."""
    reverse_position = (
        f"array_position(reverse(map_keys({literals_col})), '{_STRING_TAG}{key}')"
    )
    return f"get(reverse(map_values({literals_col})), int({reverse_position}) - 1)"


def _tag_strings(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, _QUOTED_STRING, f'"{_STRING_TAG}$1')
