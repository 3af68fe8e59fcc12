"""Column expressions for strict CSV parsing.

Spark's CSV reader is permissive and applies one schema to all files. Incoming files each
have their own header, and malformed records must be detected rather than repaired.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Tokens treated as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FIELD_KINDS = ("missing", "integer", "decimal", "text")

# Possessive quantifiers prevent backtracking, keeping matching linear in the record length.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# Common number formats that are too short to overflow, so no cast is needed to validate them.
_SHORT_INTEGER = r"\A-?+[0-9]{1,18}+\z"
_SHORT_DECIMAL = r"\A-?+[0-9]{1,18}+(?:\.[0-9]*+)?+\z"
_NON_NUMERIC_TEXT = rf"\A(?!(?:{'|'.join(MISSING_TOKENS)})\z)[^0-9.+-]"


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF. Splitting on a single literal character avoids the regex engine."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def split_fields(line: Column) -> Column:
    """Split a record into unquoted fields. Returns null if the quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def is_missing(field: Column) -> Column:
    return field.isNull() | field.isin(*MISSING_TOKENS)


def strict_number_sql(field: str, data_type: str) -> str:
    """Build SQL that parses a field as a finite number of the given type, or null if invalid.

    A plain cast would also accept surrounding whitespace, "NAN", "inf", "1f" and hexadecimal.
    """
    if data_type in INTEGER_TYPES:
        return (
            rf"if({field} RLIKE r'{_INTEGER}', try_cast({field} AS {data_type}), NULL)"
        )
    cast_sql = f"try_cast({field} AS {data_type})"
    return rf"if({field} RLIKE r'{_DECIMAL}' AND abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"


def fast_number_sql(field: str, data_type: str) -> str:
    """Build a faster variant of ``strict_number_sql`` that may also yield null for uncommon formats."""
    pattern = _SHORT_INTEGER if data_type in INTEGER_TYPES else _SHORT_DECIMAL
    return rf"if({field} RLIKE r'{pattern}', try_cast({field} AS {data_type}), NULL)"


def exclude_from_codegen(field: str, expression: str) -> str:
    """Wrap a rarely evaluated SQL expression over ``field`` in a lambda to exclude it from codegen.

    With a dozen columns, the generated code would otherwise exceed the JVM's size limit for
    JIT compilation and slow down every row.
    """
    return f"transform(array({field}), field -> {expression})[0]"


def infer_field_kind(field: Column) -> Column:
    """Classify a field as ``missing``, ``integer`` (64-bit), ``decimal`` (any other finite number) or ``text``."""
    return (
        when(is_missing(field), "missing")
        .when(field.rlike(_INTEGER) & field.try_cast("long").isNotNull(), "integer")
        .when(
            field.rlike(_DECIMAL) & (F.abs(field.try_cast("double")) < float("inf")),
            "decimal",
        )
        .otherwise("text")
    )


def infer_field_kind_code(field: Column) -> Column:
    """Return the first letter of the ``infer_field_kind`` result.

    Common cases are checked first; the fallback is wrapped in a lambda, as in ``exclude_from_codegen``.
    """
    fallback = transform(
        array(field), lambda text: substring(infer_field_kind(text), 1, 1)
    )[0]
    return (
        when(field.isNull(), "m")
        .when(
            field.rlike(_SHORT_DECIMAL), when(field.contains("."), "d").otherwise("i")
        )
        .when(field.rlike(_NON_NUMERIC_TEXT), "t")
        .otherwise(fallback)
    )
