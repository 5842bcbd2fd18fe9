"""Parse codes, numbers and JSON from untrusted text. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    from_json,
    lit,
    lower,
    substring,
    translate,
    upper,
    when,
)

from roadrisk.functions.columns import ColumnOrName, as_column, bind_once

# Code points with the Unicode White_Space property. Spark's built-in trim only removes plain spaces.
_SPACES = (
    *range(0x9, 0xE),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _SPACES))

DIGITS_PATTERN = "[0-9]+"
INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    text = as_column(text).cast("string")
    # Fast path: most values start and end with a visible ASCII character, and checking is much cheaper than trimming.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def normalise_country_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a country code."""
    return upper(strip(text))


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase ``text`` for case-insensitive name comparison."""
    return lower(strip(text))


def snake_case(text: ColumnOrName) -> Column:
    """Convert a header cell to a column name: `` Admin2 Pcode`` becomes ``admin2_pcode``."""
    return translate(folded(text), " ", "_")


def cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type`` if it fully matches ``pattern``. Spark's casts alone are too permissive."""
    text = as_column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def digits(text: ColumnOrName) -> Column:
    """Parse a digits-only string as a bigint."""
    return cast_if_matches(text, DIGITS_PATTERN, "bigint")


def whole_number(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer string as a bigint."""
    return cast_if_matches(text, INTEGER_PATTERN, "bigint")


def parse_finite_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double. Return null for ``NaN``, ``Infinity`` and values that overflow."""
    number = cast_if_matches(text, DECIMAL_PATTERN, "double")
    return when(F.abs(number) < float("inf"), number)


def parse_fatalities(text: ColumnOrName) -> Column:
    """Parse a fatality count as an integer, truncating toward zero. Unparseable values default to 0."""
    text = as_column(text).cast("string")
    decimal = cast_if_matches(strip(text), DECIMAL_PATTERN, "double")
    return coalesce(whole_number(text), decimal.try_cast("bigint"), lit(0))


def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse ``text`` as a struct of ``fields``, or null unless it is exactly one complete JSON object of that schema.

    ``from_json`` alone ignores trailing content and may return partial results for malformed input. Wrapping the text
    in an envelope detects both cases: the parser only reaches the envelope's last field if the text is well-formed.
    """
    envelope = concat(lit('{"document":'), text, lit(',"complete":true}'))
    parsed = from_json(
        envelope,
        f"document struct<{fields}>, complete boolean, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    return bind_once(
        parsed,
        lambda result: when(
            result["complete"] & result["corrupt"].isNull(), result["document"]
        ),
    )
