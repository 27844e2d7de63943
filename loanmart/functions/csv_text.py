"""Field splitting and type inference for CSV files with varying schemas."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from loanmart.functions.parsing import NUMBER_PATTERN, to_date

# Possessive quantifiers prevent a regex stack overflow on very long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_FULL_DATE_TEMPLATE = r"\A\s*+\d{4}-\d\d?-\d\d?%s\s*+\z"
_DATE_PATTERN = _FULL_DATE_TEMPLATE % ""
_TIMESTAMP_PATTERN = _FULL_DATE_TEMPLATE % r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# One bit per inferable type, in order of precedence.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8, "timestamp": 16}


def split_csv_line(line: Column) -> Column:
    """Split a CSV line on commas. Fields may be quoted, with inner quotes escaped by doubling."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of a value's compatible types. Aggregate with `bit_and` for a column."""

    def type_mask(*types: str) -> int:
        return sum(_TYPE_BITS[name] for name in types)

    integer_value = text.try_cast("decimal(38,0)")
    fits_int = (octet_length(text) < 10) | integer_value.between(-(2**31), 2**31 - 1)
    integer_mask = (
        when(fits_int, type_mask("int", "bigint", "double"))
        .when(integer_value.between(-(2**63), 2**63 - 1), type_mask("bigint", "double"))
        .otherwise(type_mask("double"))
    )
    is_valid_date = to_date(text).isNotNull()
    return (
        when(text.rlike(_INTEGER_PATTERN), integer_mask)
        .when(text.rlike(NUMBER_PATTERN), type_mask("double"))
        .when(text.rlike(_DATE_PATTERN) & is_valid_date, type_mask("date", "timestamp"))
        .when(text.rlike(_TIMESTAMP_PATTERN) & is_valid_date, type_mask("timestamp"))
        .otherwise(0)
    )


def preferred_type(types: Column) -> Column:
    """Return the highest-precedence type in a `compatible_type_mask`, or 'string' if none."""
    candidates = [
        when(types.bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return coalesce(*candidates, lit("string"))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(field)
