"""Strict string casting and parsing of dates, JSON and CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

_ISO_DATE = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def quote_identifier(column_name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column_name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Quote a string as a SQL literal. Escapes $, as Spark substitutes ${name} even in quotes."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def strict_cast(column: str, data_type: DataType) -> Column:
    """Cast the column to `data_type`, raising on invalid values even when ANSI mode is off."""
    value = F.col(quote_identifier(column))
    converted = value.try_cast(data_type)
    is_valid = converted.isNotNull()
    if isinstance(data_type, IntegralType):
        is_valid &= converted == value.try_cast("double")
    message = F.format_string(
        f"%s must be {data_type.simpleString()}, not '%s'", F.lit(column), value
    )
    return F.when(value.isNull() | is_valid, converted).otherwise(
        F.raise_error(message)
    )


def parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string, returning null unless it is a valid date."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_json(text: Column, schema: str) -> Column:
    """Parse a string with `schema`, returning null unless it is exactly one JSON document.

    Spark's parsers ignore trailing content after a valid document. To detect it, the text is
    wrapped in an array and followed by a sentinel holding its own hash, which the input cannot
    forge. The sentinel is the second element only if the text is exactly one value.

    Parsing as a variant turns an array element of the wrong type into null without affecting the
    other elements. Variants reject duplicate keys, so those documents fall back to `from_json`.
    """
    sentinel = F.md5(text)
    wrapper_schema = f"array<struct<{schema}, _seal string>>"
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]'))
    parsed = F.coalesce(
        F.try_variant_get(F.try_parse_json(wrapped), "$", wrapper_schema),
        F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS),
    )

    def extract_document(elements: Column) -> Column:
        return F.when(
            F.get(elements, 1)["_seal"] == sentinel, elements[0].dropFields("_seal")
        )

    # Bind the result to a lambda variable so the text is parsed once, not once per reference.
    return F.transform(F.array(parsed), extract_document)[0]


def json_scalar(variant: Column, type_name: str) -> Column:
    """Extract a JSON scalar of type `type_name` ('bigint' or 'boolean'); null for other types."""
    return F.when(
        F.schema_of_variant(variant) == type_name.upper(), variant.try_cast(type_name)
    )


def csv_fields(line: Column, n_fields: int) -> Column:
    """Split a CSV record into an array of fields, with null for empty fields.

    Returns null unless the line has exactly `n_fields` fields and balanced quotes; `from_csv`
    would parse such malformed lines on a best-effort basis.
    """
    pattern = "^" + ",".join([_CSV_FIELD] * n_fields) + r"\z"

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        text = F.when(field.startswith('"'), unescaped).otherwise(field)
        return F.when(text != "", text)

    fields = F.array(
        *[F.regexp_extract(line, pattern, group + 1) for group in range(n_fields)]
    )
    return F.when(line.rlike(pattern), F.transform(fields, unquote))
