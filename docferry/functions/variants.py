"""Parse and query schemaless documents as ``VARIANT`` values, preserving each field's original type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docferry.frames import quoted

WHITE_SPACE = " \t\r\n"

# Variants are built recursively, so much deeper nesting would cause a stack overflow in the task.
MAX_VARIANT_DEPTH = 1200

# By default, Spark's JSON parser treats long numbers, long strings and deep nesting as malformed input.
_NO_LIMIT = str(2**31 - 1)
MAX_JSON_PARSER_LIMITS = {
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
    "maxNestingDepth": _NO_LIMIT,
}

_STRICT_SYNTAX_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_UNLIMITED_JSON_OPTIONS = {**_STRICT_SYNTAX_OPTIONS, **MAX_JSON_PARSER_LIMITS}

# Matches the next JSON string, if well formed, and captures the text before it.
_NEXT_STRING_REGEX = (
    r'\G([^"]*+)"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
)

# Maps the first two letters of a scalar's Spark type name to its JSON type.
_SCALAR_KINDS = "map('ST', 'string', 'BI', 'integer', 'BO', 'boolean', 'DE', 'double', 'DO', 'double')"


def parse_document(text: Column, row_id: Column) -> Column:
    """Parse exactly one JSON object with unique field names into a variant. Return null for any other input.

    A document that exceeds the variant limits (``MAX_VARIANT_DEPTH`` levels, 128 MB, or 50,000 characters in a
    field name) raises an error that includes ``row_id``, rather than being treated as malformed.
    """
    # Spark's parser ignores anything after the first value. To detect trailing content, wrap the text in an array
    # with its hash as a sentinel: the sentinel is the second element only if the text is one complete value.
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    values = F.from_json(
        wrapped_json,
        "array<variant>",
        {**_UNLIMITED_JSON_OPTIONS, "maxNestingDepth": str(MAX_VARIANT_DEPTH + 1)},
    )
    blanked_json = F.regexp_replace(text, _NEXT_STRING_REGEX, '$1""')
    is_too_large = (
        (F.length(text) > MAX_VARIANT_DEPTH)
        & _is_json(blanked_json, _UNLIMITED_JSON_OPTIONS)
        & ~_is_json(text, _STRICT_SYNTAX_OPTIONS)
    )
    error_message = F.concat_ws(
        " ",
        F.lit("A document is too deep or too large to be read:"),
        row_id.cast("string"),
    )

    def extract_document(parsed: Column) -> Column:
        document = F.when(
            F.get(parsed, 1).try_cast("bigint") == sentinel, F.get(parsed, 0)
        )
        return document.when(is_too_large, F.raise_error(error_message))

    # Bind the array to a lambda argument so it is parsed once, however often it is referenced.
    return F.when(
        _starts_with_brace(text), F.transform(F.array(values), extract_document)[0]
    )


def parse_failure_reason(text: Column) -> Column:
    """Classify a parse failure as ``empty``, ``not_object`` (valid JSON of another type) or ``malformed``."""
    parsed_array = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")), "array<string>", _UNLIMITED_JSON_OPTIONS
    )
    return (
        F.when(text.isNull() | (F.btrim(text, F.lit(WHITE_SPACE)) == ""), "empty")
        .when(
            ~_starts_with_brace(text)
            & _is_json(text, _UNLIMITED_JSON_OPTIONS)
            & (F.size(parsed_array) == 1),
            "not_object",
        )
        .otherwise("malformed")
    )


def get_variant_kind(value: Column) -> Column:
    """Return ``array``, ``boolean``, ``double``, ``integer``, ``object`` or ``string``, or null for a null value.

    A number is an integer if it has no decimal point or exponent and fits in 64 bits.
    """
    # Detect objects and arrays with a cast, because inferring their schema would traverse all nested values.
    return (
        F.when(value.try_cast("struct<>").isNotNull(), "object")
        .when(value.try_cast("array<struct<>>").isNotNull(), "array")
        .otherwise(
            F.try_element_at(
                F.expr(_SCALAR_KINDS), F.substring(F.schema_of_variant(value), 1, 2)
            )
        )
    )


def get_variant_field(value: Column, *path: str, as_type: str = "variant") -> Column:
    """Return the field at ``path``, or null if it is missing. Names match exactly and may contain any character."""
    for name in reversed(path):
        as_type = f"struct<{quoted(name)}: {as_type}>"
    value = value.try_cast(as_type)
    for name in path:
        value = value.getField(name)
    return value


def variant_to_text(value: Column) -> Column:
    """Convert a variant to text, leaving strings unchanged and serializing other values as JSON."""
    return value.try_cast("string")


def variant_to_literal_text(value: Column) -> Column:
    """Convert like ``variant_to_text``, but preserve the decimal point so that 2.0 does not become 2."""
    text = variant_to_text(value)
    needs_decimal_point = F.schema_of_variant(value).startswith(
        "DECIMAL"
    ) & ~text.contains(".")
    return F.when(needs_decimal_point, F.concat(text, F.lit(".0"))).otherwise(text)


def string_of(value: Column) -> Column:
    """Return the value if it is a string, otherwise null."""
    return _cast_if_type_matches(value, "STRING")


def variant_as_integer(value: Column) -> Column:
    """Return the value if it is an integer, otherwise null."""
    return _cast_if_type_matches(value, "BIGINT")


def variant_as_boolean(value: Column) -> Column:
    """Return the value if it is a boolean, otherwise null."""
    return _cast_if_type_matches(value, "BOOLEAN")


def variant_as_array(value: Column) -> Column:
    """Return the elements if the value is an array, otherwise null."""
    return value.try_cast("array<variant>")


def _cast_if_type_matches(value: Column, spark_type: str) -> Column:
    return F.when(F.schema_of_variant(value) == spark_type, value.try_cast(spark_type))


def _starts_with_brace(text: Column) -> Column:
    return F.ltrim(text, F.lit(WHITE_SPACE)).startswith("{")


def _is_json(text: Column, options: dict[str, str]) -> Column:
    """Check JSON syntax without recursion by having the parser skip the text and read a trailing sentinel."""
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit('{"value":'), text, F.lit(',"seal":'), sentinel.cast("string"), F.lit("}")
    )
    return F.from_json(wrapped_json, "seal bigint", options)["seal"].eqNullSafe(
        sentinel
    )
