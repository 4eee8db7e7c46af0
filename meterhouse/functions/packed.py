"""Encode multiple string columns as one compact, collision-free binary key.

Shuffle compression relies on repeated byte sequences, which long account numbers lack. This
encoding packs all-digit strings at half a byte per digit. Other strings keep their original bytes,
and null is distinct from every string.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    replace,
    split,
    substr,
    unhex,
    when,
)

# Hex digits that mark the start of a field, a null value and a string stored as raw bytes.
FIELD, NULL, VERBATIM = "F", "B", "A"
# Applied in this order, these escapes keep the FIELD marker out of hex-encoded strings.
ESCAPES = (("E", "E0"), (FIELD, "E1"))


def pack_string_key(column_names: Sequence[str]) -> Column:
    """Encode the given string columns as a non-null binary key."""

    def encode_field(name: str) -> Column:
        value, hex_value = col(name), F.hex(name)
        for digit, escaped in ESCAPES:
            hex_value = replace(hex_value, lit(digit), lit(escaped))
        encoded = when(
            value.rlike("[^0-9]"), concat(lit(VERBATIM), hex_value)
        ).otherwise(value)
        return coalesce(encoded, lit(NULL))

    # Make the key non-nullable, or joins would evaluate it a second time to filter out nulls.
    return coalesce(
        unhex(concat_ws(FIELD, lit(""), *map(encode_field, column_names))), lit(b"")
    )


def unpack_string_key(key: str, column_names: Sequence[str]) -> dict[str, Column]:
    """Decode a ``key`` column built by ``pack_string_key`` into its original columns."""

    def decode_field(field: Column) -> Column:
        hex_value = substr(field, lit(2))
        for digit, escaped in reversed(ESCAPES):
            hex_value = replace(hex_value, lit(escaped), lit(digit))
        decoded = unhex(hex_value).cast("string")
        return when(field.startswith(VERBATIM), decoded).when(field != NULL, field)

    fields = split(F.hex(key), FIELD)
    return {
        name: decode_field(fields[index]) for index, name in enumerate(column_names, 1)
    }
