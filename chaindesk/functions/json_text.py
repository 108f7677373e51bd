"""Strict parsing of JSON documents that may contain invalid field values.

Leaf fields are parsed as strings and cast individually, so an invalid value nulls only its own field.
"""

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from chaindesk.functions.columns import ColumnOrName, as_column, null_unless

STRICT_SYNTAX = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INTEGER = r"-?(?:0|[1-9]\d*)"
_NUMBER = _INTEGER + r"(?:\.\d+)?(?:[eE][+-]?0*\d{1,4})?"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Numeric literals of at least this length may exceed double precision.
_LONG_NUMBER_MIN_LENGTH = 16


def parse_object(text: ColumnOrName, fields: str) -> Column:
    """Parse into a struct of the given fields, returning null unless the entire text is one valid JSON object."""
    schema = f"struct<{fields}, _checksum: bigint>"
    return _parse_strict(
        text, schema, '{"_checksum":%d}', lambda sentinel: sentinel["_checksum"]
    )


def parse_objects(text: ColumnOrName, fields: str) -> Column:
    """Parse into an array of structs, returning null unless the entire text is one valid JSON array of objects."""
    schema = f"array<struct<{fields}, _checksum: bigint>>"
    parsed = _parse_strict(
        text,
        schema,
        '[{"_checksum":%d}]',
        lambda sentinel: F.get(sentinel, 0)["_checksum"],
    )
    return null_unless(parsed, lambda elements: F.forall(elements, F.isnotnull))


def _parse_strict(
    text: ColumnOrName,
    schema: str,
    sentinel_format: str,
    get_checksum: Callable[[Column], Column],
) -> Column:
    """Parse JSON and reject trailing content, which ``from_json`` would silently ignore.

    The text is parsed as the first element of an array whose second element is a sentinel. The sentinel contains the
    text's checksum, so the input cannot spoof it.
    """
    text = as_column(text)
    checksum = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.format_string(f",{sentinel_format}]", checksum)
    )
    parsed = F.from_json(wrapped_json, f"array<{schema}>", STRICT_SYNTAX)
    return null_unless(
        parsed,
        lambda values: (F.size(values) == 2)
        & (get_checksum(F.get(values, 1)) == checksum),
    )[0]


def _quote_numbers(text: ColumnOrName, min_length: int, prefix: str = "") -> Column:
    """Quote JSON numeric literals so ``from_json`` does not convert them to doubles and reformat them.

    Each match resumes where the previous one ended and skips string literals, so digits inside strings are unchanged.
    Numbers used as object keys are also left unquoted, so invalid JSON stays invalid.
    """
    skip_pattern = rf'[^"\d-]++|{_STRING}|(?![-+.\deE]{{{min_length}}})[-+.\deE]++'
    number_pattern = rf"{_INTEGER}(?:\.\d+)?(?:[eE][+-]?\d+)?(?![-+.\deE]|\s*:)"
    return F.regexp_replace(
        text, rf"\G((?:{skip_pattern})*+)({number_pattern})", f'$1"{prefix}$2"'
    )


def preserve_number_precision(text: ColumnOrName) -> Column:
    """Quote long JSON numbers so every number can be parsed as a string without losing precision."""
    text = as_column(text)
    # Checking for a long run of digits is much faster than scanning every token, and few documents have one.
    return F.when(
        text.rlike(rf"[\d.]{{{_LONG_NUMBER_MIN_LENGTH}}}"),
        _quote_numbers(text, _LONG_NUMBER_MIN_LENGTH),
    ).otherwise(text)


def parse_verbatim(text: ColumnOrName, field_names: Collection[str]) -> Column:
    """Apply ``parse_objects`` with string fields. Non-strings become JSON text, with number formatting preserved."""
    tag = uuid.uuid4().hex

    def strip_tags(element: Column) -> Column:
        untagged = (
            F.regexp_replace(element[name], f'^{tag}|"{tag}([^"]*)"', "$1").alias(name)
            for name in field_names
        )
        return F.struct(*untagged)

    tagged = parse_objects(
        _quote_numbers(text, 1, tag),
        ", ".join(f"{name}: string" for name in field_names),
    )
    return F.transform(tagged, strip_tags)


def number_sql(path: str, data_type: str) -> str:
    """Build SQL that casts the string at ``path`` to ``data_type``, or null if it is not a JSON number or overflows.

    Surrounding spaces are allowed. Decimals round half away from zero, and ``bigint`` accepts only integer literals.
    """
    pattern = _INTEGER if data_type == "bigint" else _NUMBER
    return rf"CASE WHEN {path} RLIKE r'\A *{pattern} *\z' THEN try_cast({path} AS {data_type}) END"


def typed_number(path: str, data_type: str) -> Column:
    """Return ``number_sql`` as a column expression."""
    return F.expr(number_sql(path, data_type))


def string_value(value: Column) -> Column:
    """Extract a JSON string from a variant, returning null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
