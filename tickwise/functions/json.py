"""JSON helpers for topic payloads and exchange frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

# Bare NaN/Infinity tokens are not JSON numbers.
STRICT_JSON = {"allowNonNumericNumbers": "false"}

# A number in plain or exponent form. A cast alone also takes "1d" and "NaN".
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def sole_value(text: Column, schema: DataType | str) -> Column:
    """``text`` parsed as one JSON value of type ``schema``; null when anything follows that value.

    The JSON parser stops at the end of the first value. So the text is parsed as the first of two array
    elements: whatever follows a complete value then breaks the array or changes its length.
    """
    return _first_of_two(_pair(text, schema))


def _pair(text: Column, schema: DataType | str) -> Column:
    of = f"array<{schema}>" if isinstance(schema, str) else ArrayType(schema)
    return F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), of, STRICT_JSON)


def _first_of_two(pair: Column) -> Column:
    return F.get(pair, F.when(F.size(pair) == 2, F.lit(0)))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one complete JSON object, false otherwise (never null)."""
    return F.json_object_keys(text).isNotNull() & sole_value(text, "string").isNotNull()


def parse_object(text: Column, schema: StructType | str) -> Column:
    """Parse ``text`` into ``schema`` by exact, case-sensitive field name.

    Text that is not one complete JSON object (truncated, empty, an array, a bare
    scalar, an object with text after it) gives null; a field of the wrong JSON type is null.
    """
    return sole_value(text, f"struct<{schema}>" if isinstance(schema, str) else schema)


def with_parsed_object(df: DataFrame, name: str, text: Column, schema: StructType) -> DataFrame:
    """``df`` with :func:`parse_object` of ``text`` as column ``name``, parsed once for each row.

    As an expression, the text would be parsed again for every use of a field.
    """
    return df.select("*", F.explode_outer(F.array(_pair(text, schema))).alias(name)).withColumn(name, _first_of_two(F.col(name)))


def finite(value: Column) -> Column:
    """``value`` when it is a finite number, else null (drops NaN and infinities)."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def number(text: Column) -> Column:
    """The finite number that ``text`` spells out, else null."""
    return finite(F.when(text.rlike(_NUMBER), text.try_cast("double")))


def utf8(binary: Column) -> Column:
    """Message bytes as UTF-8 text; null stays null."""
    return binary.cast("string")


def with_variant_strings(schema: StructType) -> StructType:
    """``schema`` with its string fields parsed as VARIANT, so a number is not taken
    for text: :func:`strict_string` then keeps only real JSON strings."""
    return StructType([
        StructField(f.name, VariantType() if isinstance(f.dataType, StringType) else f.dataType, f.nullable)
        for f in schema.fields
    ])


def strict_string(value: Column) -> Column:
    """The text of a VARIANT holding a JSON string; null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.variant_get(value, "$", "string"))
