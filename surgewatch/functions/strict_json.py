"""Strict, standards-compliant JSON parsing on top of `from_json`.

By default, `from_json` ignores trailing content after the first value and coerces any token to a string. To detect
trailing content, the text is wrapped in an array whose second element is a sentinel (`_seal`) holding a hash of the
text. The sentinel only parses correctly if the text is exactly one value. String fields are declared as variants so
that their JSON type can be validated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(json_col: str, fields: str) -> Column:
    """Parse `json_col` into a struct of `fields`, or return null if it is not exactly one valid JSON object.

    On a syntax error inside a declared field, Spark may set only that field to null. A null field can therefore
    be treated as missing only if `is_object` is also true.
    """
    wrapped_json = F.expr(
        f"""concat('[', {json_col}, ',{{"_seal":', hash({json_col}), '}}]')"""
    )
    elements = F.from_json(
        wrapped_json, f"array<struct<{fields}, _seal: string>>", _STRICT_JSON_OPTIONS
    )
    sentinel = F.hash(json_col).cast("string")

    def unwrap_if_valid(parsed: Column) -> Column:
        return F.when(
            (F.size(parsed) == 2) & (F.get(parsed, 1)["_seal"] == sentinel),
            F.get(parsed, 0),
        )

    # Transforming a one-element array binds the parsed value to a lambda variable, so the JSON is parsed only once.
    return F.transform(F.array(elements), unwrap_if_valid)[0]


def is_object(json_col: str) -> Column:
    """Return whether `json_col` is exactly one valid JSON object."""
    return parse_object(json_col, "_unused: string").isNotNull()


def parse_typed(json_col: str, fields: str) -> Column:
    """Parse `json_col` into a struct of `fields` plus `_mistyped`, which is non-null on a type mismatch."""
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_mistyped"}
    return F.from_json(json_col, f"struct<{fields}, _mistyped: string>", options)


def string_value(variant: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def integer_value(variant: Column) -> Column:
    """Return the value of a 64-bit integer literal, or null for anything else, including fractions and exponents."""
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))


def is_not_string(variant: Column) -> Column:
    """Return whether the value is present and is neither a JSON null nor a string."""
    return variant.isNotNull() & ~F.schema_of_variant(variant).isin("STRING", "VOID")
