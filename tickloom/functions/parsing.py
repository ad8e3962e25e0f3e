"""Strict JSON and number parsing.

Spark's JSON readers stop after the first value and silently accept trailing data. To detect this, the
input is parsed as the first element of an array, followed by a sentinel with a random key. The sentinel
is the second element only if the input was exactly one complete JSON value.
"""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tickloom.schemas import BOOLEAN, record

_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = f"end_{uuid.uuid4().hex[:16]}"


def _wrap_with_sentinel(text: Column | str) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL_KEY}":true}}]'))


def parse_json_struct(text: Column | str, schema: StructType) -> Column:
    """Parse JSON text against ``schema``. Use ``extract_struct`` to unwrap the result."""
    return F.from_json(
        _wrap_with_sentinel(text),
        ArrayType(record(schema, **{_SENTINEL_KEY: BOOLEAN})),
        _STRICT_JSON_OPTIONS,
    )


def extract_struct(parsed: Column) -> Column:
    """Return the parsed struct, or null for malformed JSON. Fields with mismatched types are null."""
    return F.when(F.get(parsed, 1)[_SENTINEL_KEY], F.get(parsed, 0))


def parse_json_variant(spark: SparkSession, text: Column | str) -> Column:
    """Parse JSON text without a schema. Use ``extract_variant`` to unwrap the result.

    Duplicate keys resolve to the last value, as in ``parse_json_struct``. Spark only supports this through
    a session-level config, which this function enables as a side effect.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(_wrap_with_sentinel(text))


def extract_variant(parsed: Column) -> Column:
    """Return the parsed value as a variant, or null for malformed JSON."""
    return F.when(
        F.try_variant_get(parsed, f"$[1].{_SENTINEL_KEY}", "boolean"),
        F.try_variant_get(parsed, "$[0]", "variant"),
    )


def get_variant_field(
    variant: Column | str, name: str, data_type: str = "variant"
) -> Column:
    """Get a field by its case-sensitive name. As a variant, a JSON null is distinct from a missing field."""
    return F.try_variant_get(variant, f"$.{name}", data_type)


def is_object(variant: Column | str) -> Column:
    """Check whether a variant holds a JSON object."""
    return F.try_variant_get(variant, "$", "struct<>").isNotNull()


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a double. Any other input, including ``NaN``, ``1,5`` and ``1d``, returns null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
